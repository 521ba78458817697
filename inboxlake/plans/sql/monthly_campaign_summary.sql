-- Sent campaigns per send month, from the latest versions.
WITH v AS (
    SELECT json_data::JSON -> '_airbyte_data' AS p,
           (json_data::JSON ->> '_airbyte_extracted_at')::BIGINT AS ext,
           json_data::JSON ->> '_airbyte_raw_id' AS raw_id
    FROM campaign_sync
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY p ->> 'id' ORDER BY ext DESC, raw_id DESC) AS rn FROM v
    ) WHERE rn = 1
)
SELECT CAST(date_trunc('month', CAST(regexp_replace(p ->> 'send_time', '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP)) AS DATE) AS send_month,
       count(*) AS campaigns,
       sum(CAST(round(CAST(p ->> 'emails_sent' AS DOUBLE)) AS BIGINT)) AS emails_sent,
       avg(CAST(p -> 'report_summary' ->> 'open_rate' AS DOUBLE)) AS avg_open_rate
FROM latest WHERE p ->> 'status' = 'sent' AND (p ->> 'send_time') IS NOT NULL
GROUP BY 1
