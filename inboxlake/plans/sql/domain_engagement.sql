-- People, openers and clickers per address domain.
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
, d AS (
    SELECT *, CASE WHEN strpos(lower(trim(email_address)), '@') > 0
                   THEN regexp_extract(lower(trim(email_address)), '@([^@]*)$', 1)
                   ELSE lower(trim(email_address)) END AS domain
    FROM ev
), g AS (
    SELECT domain, count(DISTINCT email_id) AS people,
           count(DISTINCT email_id) FILTER (WHERE action = 'open') AS openers,
           count(DISTINCT email_id) FILTER (WHERE action = 'click') AS clickers
    FROM d GROUP BY domain
)
SELECT domain, people, openers, clickers,
       CASE WHEN openers > 0 THEN clickers / openers END AS click_to_open
FROM g
