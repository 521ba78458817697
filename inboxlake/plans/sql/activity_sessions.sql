-- Sessions per subscriber with a 30-minute inactivity gap.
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
, t AS (
    SELECT email_id, campaign_id, event_time,
           lag(event_time) OVER (PARTITION BY email_id ORDER BY event_time) AS prev
    FROM ev WHERE event_time IS NOT NULL
), s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY email_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
    FROM t
)
SELECT email_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(DISTINCT campaign_id) AS campaigns
FROM s GROUP BY email_id, session
