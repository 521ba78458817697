-- Reported unique opens and clicks next to those observed in distinct events.
WITH raw AS (
    SELECT json_data::JSON -> '_airbyte_data' AS p,
           (json_data::JSON ->> '_airbyte_extracted_at')::BIGINT AS ext
    FROM activity_sync
), ev AS (
    SELECT any_value(p ->> 'email_id') AS email_id,
           any_value(p ->> 'campaign_id') AS campaign_id,
           any_value(p ->> 'action') AS action,
           any_value(CAST(regexp_replace(p ->> 'timestamp', '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP)) AS event_time,
           any_value(p ->> 'url') AS url,
           any_value(p ->> 'ip') AS ip,
           any_value(p ->> 'email_address') AS email_address,
           any_value(p ->> 'list_id') AS list_id,
           any_value(p ->> 'type') AS bounce_type,
           count(*) AS copies,
           min(ext) AS first_ext
    FROM raw
    GROUP BY p -> 'action', p -> 'campaign_id', p -> 'email_address', p -> 'email_id', p -> 'ip',
             p -> 'list_id', p -> 'list_is_active', p -> 'timestamp', p -> 'type', p -> 'url'
), latest AS (
    SELECT * FROM (
        SELECT json_data::JSON -> '_airbyte_data' AS p,
               row_number() OVER (PARTITION BY json_data::JSON -> '_airbyte_data' ->> 'id'
                                  ORDER BY (json_data::JSON ->> '_airbyte_extracted_at')::BIGINT DESC,
                                           json_data::JSON ->> '_airbyte_raw_id' DESC) AS rn
        FROM campaign_sync
    ) WHERE rn = 1
),
obs AS (
    SELECT campaign_id, count(DISTINCT email_id) FILTER (WHERE action = 'open') AS observed_unique_opens,
           count(*) FILTER (WHERE action = 'click') AS observed_clicks
    FROM ev GROUP BY campaign_id
)
SELECT p ->> 'id' AS campaign_id,
       CAST(round(CAST(p -> 'report_summary' ->> 'unique_opens' AS DOUBLE)) AS BIGINT) AS reported_unique_opens,
       coalesce(observed_unique_opens, 0) AS observed_unique_opens,
       CAST(round(CAST(p -> 'report_summary' ->> 'clicks' AS DOUBLE)) AS BIGINT) AS reported_clicks,
       coalesce(observed_clicks, 0) AS observed_clicks,
       CAST(round(CAST(p -> 'report_summary' ->> 'unique_opens' AS DOUBLE)) AS BIGINT) - coalesce(observed_unique_opens, 0) AS open_gap
FROM latest LEFT JOIN obs ON obs.campaign_id = latest.p ->> 'id'
WHERE (p -> 'report_summary') IS NOT NULL AND json_type(p -> 'report_summary') <> 'NULL'
