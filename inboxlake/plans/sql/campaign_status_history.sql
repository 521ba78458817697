-- Runs of equal campaign status over successive syncs.
WITH v AS (
    SELECT DISTINCT json_data::JSON -> '_airbyte_data' ->> 'id' AS campaign_id,
           json_data::JSON -> '_airbyte_data' ->> 'status' AS s,
           (json_data::JSON ->> '_airbyte_extracted_at')::BIGINT AS ext,
           json_data::JSON ->> '_airbyte_raw_id' AS raw_id
    FROM campaign_sync
), m AS (
    SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(s) OVER w IS NOT DISTINCT FROM s THEN 0 ELSE 1 END AS starts
    FROM v WINDOW w AS (PARTITION BY campaign_id ORDER BY ext, raw_id)
), r AS (
    SELECT campaign_id, s, ext, lead(ext) OVER (PARTITION BY campaign_id ORDER BY ext, raw_id) AS next_ext
    FROM m WHERE starts = 1
)
SELECT campaign_id, s AS campaign_status, make_timestamp(ext * 1000) AS valid_from,
       make_timestamp(next_ext * 1000) AS valid_to, next_ext IS NULL AS is_current
FROM r
