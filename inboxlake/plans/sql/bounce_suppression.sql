-- Any hard bounce, or soft bounces in three or more campaigns.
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
, b AS (
    SELECT email_id,
           any_value(lower(trim(email_address))) FILTER (WHERE email_address IS NOT NULL) AS email,
           count(*) FILTER (WHERE bounce_type = 'hard') AS hard_bounces,
           count(DISTINCT campaign_id) FILTER (WHERE bounce_type = 'soft') AS soft_bounce_campaigns,
           max(event_time) AS last_bounce
    FROM ev WHERE action = 'bounce' GROUP BY email_id
)
SELECT email_id, email, hard_bounces, soft_bounce_campaigns, last_bounce FROM b
WHERE hard_bounces > 0 OR soft_bounce_campaigns >= 3
