-- Whether each current member may be sent to, and the first reason against it.
WITH member AS (
    WITH m AS (
        SELECT json_data::JSON -> '_airbyte_data' AS p,
               (json_data::JSON ->> '_airbyte_extracted_at')::BIGINT AS ext,
               json_data::JSON ->> '_airbyte_raw_id' AS raw_id
        FROM member_sync
    ), cur AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY p ->> 'list_id', p ->> 'id'
                                         ORDER BY CAST(regexp_replace(nullif(p ->> 'last_changed', ''), '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP) DESC NULLS LAST, ext DESC, raw_id DESC) AS rn
            FROM m
        ) WHERE rn = 1
    )
    SELECT p ->> 'list_id' AS list_id, p ->> 'id' AS member_id,
           lower(trim(p ->> 'email_address')) AS email_address, p ->> 'status' AS status,
           CAST(round(CAST(p ->> 'member_rating' AS DOUBLE)) AS BIGINT) AS member_rating,
           CAST(p ->> 'vip' AS BOOLEAN) AS vip, nullif(p ->> 'language', '') AS language,
           CAST(regexp_replace(nullif(p ->> 'last_changed', ''), '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP) AS last_changed,
           trim(p -> 'merge_fields' ->> 'FNAME') AS first_name
    FROM cur
), bounced AS (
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
), gone AS (
    SELECT json_data::JSON -> '_airbyte_data' ->> 'list_id' AS list_id,
           json_data::JSON -> '_airbyte_data' ->> 'email_id' AS email_id,
           CAST(regexp_replace(json_data::JSON -> '_airbyte_data' ->> 'timestamp', '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP) AS at
    FROM unsubscribe_sync
), judged AS (
    SELECT list_id, member_id, email_address,
           CASE WHEN status IS DISTINCT FROM 'subscribed' THEN 'not_subscribed'
                WHEN EXISTS (SELECT 1 FROM gone g WHERE g.list_id = m.list_id AND g.email_id = m.member_id
                             AND (g.at IS NULL OR m.last_changed IS NULL OR g.at >= m.last_changed)) THEN 'unsubscribed'
                WHEN EXISTS (SELECT 1 FROM bounced b WHERE b.email_id = m.member_id) THEN 'bounced' END AS reason
    FROM member m
)
SELECT list_id, member_id, email_address, reason IS NULL AS may_send, reason FROM judged
