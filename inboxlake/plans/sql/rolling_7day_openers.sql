-- Distinct openers per list in the seven days ending on each day with an open.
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
, o AS (
    SELECT DISTINCT list_id, email_id, CAST(event_time AS DATE) AS d
    FROM ev WHERE action = 'open' AND event_time IS NOT NULL
), days AS (SELECT DISTINCT list_id, d AS day FROM o)
SELECT days.list_id, days.day, count(DISTINCT o.email_id) AS openers_7d
FROM days JOIN o ON o.list_id IS NOT DISTINCT FROM days.list_id
     AND o.d BETWEEN days.day - INTERVAL 6 DAY AND days.day
GROUP BY 1, 2
