-- Five highest reported click rates per send month.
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
, r AS (
    SELECT CAST(date_trunc('month', CAST(regexp_replace(p ->> 'send_time', '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP)) AS DATE) AS send_month,
           p ->> 'id' AS campaign_id,
           CAST(p -> 'report_summary' ->> 'click_rate' AS DOUBLE) AS click_rate,
           CAST(round(CAST(p ->> 'emails_sent' AS DOUBLE)) AS BIGINT) AS emails_sent
    FROM latest
    WHERE (p ->> 'send_time') IS NOT NULL AND (p -> 'report_summary' ->> 'click_rate') IS NOT NULL
), k AS (
    SELECT *, row_number() OVER (PARTITION BY send_month ORDER BY click_rate DESC, campaign_id) AS campaign_rank FROM r
)
SELECT send_month, CAST(campaign_rank AS INTEGER) AS campaign_rank, campaign_id, click_rate, emails_sent
FROM k WHERE campaign_rank <= 5
