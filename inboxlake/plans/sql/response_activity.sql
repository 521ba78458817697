-- Events of the last activity response of every campaign.
WITH r AS (
    SELECT body::JSON AS b, called_at, call_id FROM api_calls
    WHERE endpoint = 'email_activity' AND http_status = 200 AND body IS NOT NULL
), latest AS (
    SELECT b FROM (
        SELECT b, row_number() OVER (PARTITION BY b ->> 'campaign_id' ORDER BY called_at DESC NULLS LAST, call_id DESC) AS rn
        FROM r WHERE b ->> 'campaign_id' IS NOT NULL
    ) WHERE rn = 1
), people AS (
    SELECT b ->> 'campaign_id' AS campaign_id, unnest(CAST(b -> 'emails' AS JSON[])) AS e FROM latest
), events AS (
    SELECT campaign_id, e ->> 'email_id' AS email_id, unnest(CAST(e -> 'activity' AS JSON[])) AS a FROM people
)
SELECT campaign_id, email_id, a ->> 'action' AS action,
       CAST(regexp_replace(a ->> 'timestamp', '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP) AS email_timestamp,
       a ->> 'url' AS email_url, a ->> 'ip' AS email_ip
FROM events
