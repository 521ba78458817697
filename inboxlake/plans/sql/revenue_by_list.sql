-- Reported orders and revenue per list and send year, from the latest campaign versions.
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
SELECT p -> 'recipients' ->> 'list_id' AS list_id,
       CAST(year(CAST(regexp_replace(p ->> 'send_time', '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP)) AS INTEGER) AS year,
       count(*) AS campaigns,
       CAST(sum(coalesce(CAST(round(CAST(p -> 'report_summary' -> 'ecommerce' ->> 'total_orders' AS DOUBLE)) AS BIGINT), 0)) AS BIGINT) AS total_orders,
       sum(coalesce(CAST(p -> 'report_summary' -> 'ecommerce' ->> 'total_revenue' AS DOUBLE), 0.0)) AS total_revenue
FROM latest WHERE (p ->> 'send_time') IS NOT NULL
GROUP BY 1, 2
