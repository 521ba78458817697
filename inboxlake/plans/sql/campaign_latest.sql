-- Latest synced version of every campaign, with its number of distinct raw ids.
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
, n AS (SELECT p ->> 'id' AS id, count(DISTINCT raw_id) AS versions FROM v GROUP BY 1)
SELECT p ->> 'id' AS campaign_id,
       CAST(round(CAST(p ->> 'web_id' AS DOUBLE)) AS BIGINT) AS web_id,
       p ->> 'status' AS campaign_status, p ->> 'type' AS campaign_type,
       p -> 'recipients' ->> 'list_id' AS list_id,
       CAST(regexp_replace(p ->> 'create_time', '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP) AS create_time,
       CAST(regexp_replace(p ->> 'send_time', '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP) AS send_time,
       CAST(round(CAST(p ->> 'emails_sent' AS DOUBLE)) AS BIGINT) AS emails_sent,
       CAST(round(CAST(p -> 'report_summary' ->> 'opens' AS DOUBLE)) AS BIGINT) AS opens,
       CAST(round(CAST(p -> 'report_summary' ->> 'unique_opens' AS DOUBLE)) AS BIGINT) AS unique_opens,
       CAST(round(CAST(p -> 'report_summary' ->> 'clicks' AS DOUBLE)) AS BIGINT) AS clicks,
       make_timestamp(ext * 1000) AS extracted_at, n.versions
FROM latest JOIN n ON n.id IS NOT DISTINCT FROM latest.p ->> 'id'
