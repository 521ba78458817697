-- Requests, calls, failures and timeouts per extraction run.
WITH r AS (
    SELECT run_at, request_id, count(*) AS calls,
           count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed_calls,
           bool_or(coalesce(http_status = 200, false)) AS landed
    FROM api_calls GROUP BY 1, 2
)
SELECT run_at, count(*) AS requests, sum(calls)::BIGINT AS calls, sum(failed_calls)::BIGINT AS failed_calls,
       count(*) FILTER (WHERE NOT landed) AS timeouts, count(*) FILTER (WHERE landed) AS landed,
       sum(failed_calls) / sum(calls) AS error_rate
FROM r GROUP BY run_at
