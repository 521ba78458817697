-- Activity rows whose list differs from the list of the campaign's latest version.
WITH latest AS (
    SELECT * FROM (
        SELECT json_data::JSON -> '_airbyte_data' AS p,
               row_number() OVER (PARTITION BY json_data::JSON -> '_airbyte_data' ->> 'id'
                                  ORDER BY (json_data::JSON ->> '_airbyte_extracted_at')::BIGINT DESC,
                                           json_data::JSON ->> '_airbyte_raw_id' DESC) AS rn
        FROM campaign_sync
    ) WHERE rn = 1
),
a AS (
    SELECT json_data::JSON -> '_airbyte_data' ->> 'campaign_id' AS campaign_id,
           json_data::JSON -> '_airbyte_data' ->> 'list_id' AS activity_list_id
    FROM activity_sync
)
SELECT a.campaign_id, latest.p -> 'recipients' ->> 'list_id' AS campaign_list_id, a.activity_list_id,
       count(*) AS events
FROM a JOIN latest ON latest.p ->> 'id' = a.campaign_id
WHERE (latest.p -> 'recipients' ->> 'list_id') IS NOT NULL
  AND (latest.p -> 'recipients' ->> 'list_id') <> a.activity_list_id
GROUP BY 1, 2, 3
