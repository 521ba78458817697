-- Month windows (offsets 1 and 2) of every extraction run and their labels.
WITH w AS (
    SELECT DISTINCT run_at AS as_of, d AS month_diff,
           date_trunc('month', run_at) - to_months(d) AS window_start,
           date_trunc('month', run_at) - to_months(d - 1) - INTERVAL 1 SECOND AS window_end
    FROM api_calls, (VALUES (1), (2)) m(d)
)
SELECT as_of, CAST(month_diff AS INTEGER) AS month_diff, CAST(window_start AS TIMESTAMP) AS window_start,
       CAST(window_end AS TIMESTAMP) AS window_end,
       strftime(window_start, '%Y-%m-%dT%H:%M:%S+00:00') AS since_text,
       strftime(window_end, '%Y-%m-%dT%H:%M:%S+00:00') AS before_text,
       strftime(window_start, '%Y%m%dT%H%M%S') || '-' || strftime(window_end, '%Y%m%dT%H%M%S') AS window_id,
       'campaigns' || strftime(window_start, '%Y%m%dT%H%M%S') || '-' || strftime(window_end, '%Y%m%dT%H%M%S') || '.json' AS campaign_file
FROM w
