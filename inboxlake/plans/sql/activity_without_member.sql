-- Activity from addresses that are not members of the event's list.
WITH a AS (
    SELECT json_data::JSON -> '_airbyte_data' ->> 'list_id' AS list_id,
           json_data::JSON -> '_airbyte_data' ->> 'email_id' AS email_id,
           json_data::JSON -> '_airbyte_data' ->> 'campaign_id' AS campaign_id
    FROM activity_sync
), m AS (
    SELECT DISTINCT json_data::JSON -> '_airbyte_data' ->> 'list_id' AS list_id,
           json_data::JSON -> '_airbyte_data' ->> 'id' AS member_id
    FROM member_sync
)
SELECT list_id, email_id, count(*) AS events, count(DISTINCT campaign_id) AS campaigns
FROM a WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.list_id = a.list_id AND m.member_id = a.email_id)
GROUP BY 1, 2
