-- Opens, clicks, bounces and unique people per campaign over distinct events.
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
)
SELECT campaign_id,
       count(*) FILTER (WHERE action = 'open') AS opens,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       count(*) FILTER (WHERE action = 'bounce') AS bounces,
       count(DISTINCT email_id) FILTER (WHERE action = 'open') AS unique_openers,
       count(DISTINCT email_id) FILTER (WHERE action = 'click') AS unique_clickers
FROM ev GROUP BY campaign_id
