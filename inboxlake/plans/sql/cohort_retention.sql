-- Share of each signup cohort with an open in each of the twelve months after signup.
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
),
members AS (
    SELECT json_data::JSON -> '_airbyte_data' ->> 'id' AS member_id,
           min(CAST(regexp_replace(nullif(json_data::JSON -> '_airbyte_data' ->> 'timestamp_signup', ''), '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP)) AS t
    FROM member_sync GROUP BY 1
), cohorts AS (
    SELECT member_id, CAST(date_trunc('month', t) AS DATE) AS cohort_month FROM members
    WHERE t IS NOT NULL AND member_id IS NOT NULL
), sizes AS (SELECT cohort_month, count(*) AS members FROM cohorts GROUP BY 1),
opens AS (
    SELECT DISTINCT email_id AS member_id, CAST(date_trunc('month', event_time) AS DATE) AS open_month
    FROM ev WHERE action = 'open' AND event_time IS NOT NULL
), active AS (
    SELECT cohort_month, CAST(datediff('month', cohort_month, open_month) AS INTEGER) AS month_offset,
           count(DISTINCT cohorts.member_id) AS active
    FROM cohorts JOIN opens USING (member_id)
    WHERE datediff('month', cohort_month, open_month) BETWEEN 0 AND 12
    GROUP BY 1, 2
)
SELECT sizes.cohort_month, CAST(k AS INTEGER) AS month_offset, members, coalesce(active, 0) AS active,
       coalesce(active, 0) / members AS rate
FROM sizes CROSS JOIN range(0, 13) r(k)
LEFT JOIN active ON active.cohort_month = sizes.cohort_month AND active.month_offset = k
