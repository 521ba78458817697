-- Email ids seen with more than one raw address spelling.
WITH a AS (
    SELECT json_data::JSON -> '_airbyte_data' ->> 'email_id' AS email_id,
           json_data::JSON -> '_airbyte_data' ->> 'email_address' AS addr
    FROM activity_sync
), g AS (
    SELECT email_id, count(DISTINCT addr) AS spellings, count(*) AS rows,
           count(DISTINCT lower(trim(addr))) AS forms, any_value(lower(trim(addr))) FILTER (WHERE addr IS NOT NULL) AS form
    FROM a GROUP BY email_id
)
SELECT email_id, CASE WHEN forms = 1 THEN form END AS canonical_email, spellings, rows,
       md5(CASE WHEN forms = 1 THEN form END) = email_id AS id_matches
FROM g WHERE spellings > 1
