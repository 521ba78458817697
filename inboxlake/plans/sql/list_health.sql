-- Current members of each list by status.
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
, lists AS (SELECT DISTINCT json_data::JSON -> '_airbyte_data' ->> 'id' AS list_id FROM list_sync),
c AS (
    SELECT p ->> 'list_id' AS list_id,
           count(*) FILTER (WHERE p ->> 'status' = 'subscribed') AS subscribed,
           count(*) FILTER (WHERE p ->> 'status' = 'unsubscribed') AS unsubscribed,
           count(*) FILTER (WHERE p ->> 'status' = 'cleaned') AS cleaned,
           count(*) FILTER (WHERE p ->> 'status' = 'pending') AS pending,
           count(*) FILTER (WHERE p ->> 'status' = 'transactional') AS transactional
    FROM cur GROUP BY 1
)
SELECT lists.list_id, coalesce(subscribed, 0) AS subscribed, coalesce(unsubscribed, 0) AS unsubscribed,
       coalesce(cleaned, 0) AS cleaned, coalesce(pending, 0) AS pending,
       coalesce(transactional, 0) AS transactional,
       coalesce(subscribed, 0) + coalesce(unsubscribed, 0) + coalesce(cleaned, 0) + coalesce(pending, 0)
         + coalesce(transactional, 0) AS total
FROM lists LEFT JOIN c USING (list_id) WHERE lists.list_id IS NOT NULL
