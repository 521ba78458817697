-- Combinations of A/B-tested campaigns, from the latest record of each campaign.
WITH v AS (
    SELECT json_data::JSON -> '_airbyte_data' AS p,
           (json_data::JSON ->> '_airbyte_extracted_at')::BIGINT AS ext,
           json_data::JSON ->> '_airbyte_raw_id' AS raw_id
    FROM campaign_sync
), latest AS (
    SELECT p ->> 'id' AS id, p -> 'variate_settings' AS t FROM (
        SELECT *, row_number() OVER (PARTITION BY p ->> 'id' ORDER BY ext DESC, raw_id DESC) AS rn FROM v
    ) WHERE rn = 1
), c AS (
    SELECT id, t, unnest(range(json_array_length(t -> 'combinations')::BIGINT)) AS n FROM latest
    WHERE json_array_length(t -> 'combinations') > 0
), s AS (
    SELECT id, t, n, CAST(t -> 'combinations' AS JSON[])[n + 1] AS x FROM c
)
SELECT id AS campaign_id, CAST(n + 1 AS INTEGER) AS position, x ->> 'id' AS combination_id,
       CAST(x ->> 'recipients' AS BIGINT) AS recipients,
       CAST(t -> 'subject_lines' AS VARCHAR[])[CAST(x ->> 'subject_line' AS INTEGER) + 1] AS subject_line,
       CAST(t -> 'contents' AS VARCHAR[])[CAST(x ->> 'content_description' AS INTEGER) + 1] AS content,
       CAST(t -> 'from_names' AS VARCHAR[])[CAST(x ->> 'from_name' AS INTEGER) + 1] AS from_name,
       t ->> 'winner_criteria' AS winner_criteria,
       x ->> 'id' = t ->> 'winning_combination_id' AS is_winner
FROM s
