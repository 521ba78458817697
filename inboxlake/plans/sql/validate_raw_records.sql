-- Raw records the models cannot use, with the first failing rule.
WITH c AS (
    SELECT 'campaign_sync' AS dataset, file_path, line_no,
           CASE WHEN (json_data::JSON -> '_airbyte_data' ->> 'id') IS NULL THEN 'missing_id'
                WHEN (json_data::JSON -> '_airbyte_data' ->> 'create_time') IS NULL THEN 'missing_create_time' END AS reason
    FROM campaign_sync
), a AS (
    SELECT 'activity_sync' AS dataset, file_path, line_no,
           CASE WHEN (json_data::JSON -> '_airbyte_data' ->> 'campaign_id') IS NULL THEN 'missing_campaign_id'
                WHEN (json_data::JSON -> '_airbyte_data' ->> 'email_id') IS NULL THEN 'missing_email_id'
                WHEN (json_data::JSON -> '_airbyte_data' ->> 'timestamp') IS NULL THEN 'missing_timestamp' END AS reason
    FROM activity_sync
)
SELECT * FROM c WHERE reason IS NOT NULL UNION ALL SELECT * FROM a WHERE reason IS NOT NULL
