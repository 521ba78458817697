-- Audit-log rows of every call attempt, in the extraction job's wording.
WITH r AS (
    SELECT request_id, any_value(endpoint) AS endpoint, any_value(campaign_id) AS campaign_id,
           any_value(since_send_time) AS s, any_value(before_send_time) AS b,
           min(called_at) FILTER (WHERE http_status = 200) AS landed_at
    FROM api_calls GROUP BY request_id
), f AS (
    SELECT *, CASE WHEN endpoint = 'campaigns' THEN 'campaign/campaigns' ELSE 'email/emailcampaign' || campaign_id || '_' END
              || replace(left(s, 10), '-', '') || 'T' || replace(substr(s, 12, 8), ':', '') || '-'
              || replace(left(b, 10), '-', '') || 'T' || replace(substr(b, 12, 8), ':', '') || '.json' AS item
    FROM r
), w AS (
    SELECT request_id, item,
           CASE WHEN landed_at IS NULL THEN NULL
                WHEN row_number() OVER (PARTITION BY item ORDER BY landed_at ASC NULLS LAST, request_id) = 1 THEN 'File created'
                ELSE 'File overwritten' END AS write_text
    FROM f
), c AS (SELECT a.*, w.item, w.write_text FROM api_calls a JOIN w USING (request_id))
SELECT called_at AS log_time, 'API call' AS log_item, 'API get' AS log_description FROM c WHERE http_status = 200
UNION ALL
SELECT called_at, item, write_text FROM c WHERE http_status = 200
UNION ALL
SELECT called_at, 'Error', coalesce(nullif(error, ''), 'No error message') FROM c WHERE http_status IS NULL OR http_status <> 200
UNION ALL
SELECT called_at, 'Wait', 'Waiting before trying again in 5s (' || (attempt * 5) || 's out of 10s)'
FROM c WHERE (http_status IS NULL OR http_status <> 200) AND attempt < 2
UNION ALL
SELECT called_at, 'Timeout', 'Timeout - total wait time exceeded (' || (attempt * 5) || 's out of 10s)'
FROM c WHERE (http_status IS NULL OR http_status <> 200) AND attempt >= 2
