-- One outcome per request: attempts, failed-attempt errors in order, final status.
SELECT request_id, CAST(count(*) AS INTEGER) AS attempts,
       coalesce(list(coalesce(nullif(error, ''), 'No error message') ORDER BY attempt, call_id)
                FILTER (WHERE http_status IS NULL OR http_status <> 200), []) AS errors,
       CASE WHEN bool_or(http_status = 200) THEN 'ok' ELSE 'timeout' END AS status,
       arg_max(called_at, attempt * 1000000000 + call_id) AS last_called_at
FROM api_calls GROUP BY request_id
