-- Extraction lag of timed activity rows per UTC extraction date.
WITH a AS (
    SELECT (json_data::JSON ->> '_airbyte_extracted_at')::BIGINT AS ext,
           CAST(regexp_replace(json_data::JSON -> '_airbyte_data' ->> 'timestamp', '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP) AS t
    FROM activity_sync
), l AS (
    SELECT CAST(make_timestamp(ext * 1000) AS DATE) AS extract_date,
           (ext / 1000.0 - epoch_us(t) / 1000000.0) / 3600.0 AS lag
    FROM a WHERE t IS NOT NULL
)
SELECT extract_date, count(*) AS rows, count(*) FILTER (WHERE lag > 48) AS late_rows,
       max(lag) AS max_lag_hours, count(*) FILTER (WHERE lag < 0) AS negative_lag_rows
FROM l GROUP BY extract_date
