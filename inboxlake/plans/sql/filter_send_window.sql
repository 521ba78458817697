-- Campaign records sent in May or June 2024 (the windows of 2024-07-15).
WITH c AS (
    SELECT file_path, line_no, json_data::JSON -> '_airbyte_data' ->> 'id' AS campaign_id,
           CAST(regexp_replace(json_data::JSON -> '_airbyte_data' ->> 'send_time', '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP) AS send_time
    FROM campaign_sync
)
SELECT file_path, line_no, campaign_id, send_time,
       CASE WHEN send_time < TIMESTAMP '2024-06-01' THEN '20240501T000000-20240531T235959'
            ELSE '20240601T000000-20240630T235959' END AS window_id
FROM c WHERE send_time >= TIMESTAMP '2024-05-01' AND send_time < TIMESTAMP '2024-07-01'
