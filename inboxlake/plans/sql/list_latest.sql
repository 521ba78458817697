-- Latest version of every audience list.
WITH v AS (
    SELECT json_data::JSON -> '_airbyte_data' AS p,
           (json_data::JSON ->> '_airbyte_extracted_at')::BIGINT AS ext,
           json_data::JSON ->> '_airbyte_raw_id' AS raw_id
    FROM list_sync
), l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY p ->> 'id' ORDER BY ext DESC, raw_id DESC) AS rn FROM v) WHERE rn = 1
)
SELECT p ->> 'id' AS list_id, p ->> 'name' AS list_name, p ->> 'visibility' AS visibility,
       CAST(regexp_replace(p ->> 'date_created', '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS TIMESTAMP) AS date_created,
       CAST(round(CAST(p -> 'stats' ->> 'member_count' AS DOUBLE)) AS BIGINT) AS member_count,
       CAST(round(CAST(p -> 'stats' ->> 'unsubscribe_count' AS DOUBLE)) AS BIGINT) AS unsubscribe_count,
       CAST(p -> 'stats' ->> 'open_rate' AS DOUBLE) AS open_rate
FROM l
