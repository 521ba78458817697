-- Emails sent, openers, clickers and first-time unsubscribers per campaign.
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
u AS (
    SELECT json_data::JSON -> '_airbyte_data' ->> 'list_id' AS list_id,
           json_data::JSON -> '_airbyte_data' ->> 'email_id' AS email_id,
           json_data::JSON -> '_airbyte_data' ->> 'campaign_id' AS campaign_id,
           CAST(regexp_replace(json_data::JSON -> '_airbyte_data' ->> 'timestamp', '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP) AS t,
           json_data::JSON ->> '_airbyte_raw_id' AS raw_id
    FROM unsubscribe_sync
), first_unsub AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY list_id, email_id ORDER BY t ASC NULLS LAST, raw_id DESC) AS rn
        FROM u
    ) WHERE rn = 1
), people AS (
    SELECT campaign_id, count(DISTINCT email_id) FILTER (WHERE action = 'open') AS openers,
           count(DISTINCT email_id) FILTER (WHERE action = 'click') AS clickers
    FROM ev GROUP BY campaign_id
), unsubs AS (
    SELECT campaign_id, count(*) AS unsubscribers FROM first_unsub WHERE campaign_id IS NOT NULL GROUP BY 1
)
SELECT p ->> 'id' AS campaign_id, CAST(round(CAST(p ->> 'emails_sent' AS DOUBLE)) AS BIGINT) AS emails_sent,
       coalesce(openers, 0) AS openers, coalesce(clickers, 0) AS clickers,
       coalesce(unsubscribers, 0) AS unsubscribers
FROM latest
LEFT JOIN people ON people.campaign_id = latest.p ->> 'id'
LEFT JOIN unsubs ON unsubs.campaign_id = latest.p ->> 'id'
