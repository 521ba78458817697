-- Listed bytes of every sync file against the bytes of its sync lines.
WITH lines AS (
    SELECT file_path, json_data FROM campaign_sync UNION ALL SELECT file_path, json_data FROM activity_sync
    UNION ALL SELECT file_path, json_data FROM member_sync UNION ALL SELECT file_path, json_data FROM unsubscribe_sync
    UNION ALL SELECT file_path, json_data FROM list_sync
), e AS (
    SELECT file_path AS path, sum(octet_length(encode(json_data)) + 1)::BIGINT AS expected_bytes, count(*) AS lines
    FROM lines GROUP BY 1
), l AS (SELECT path, length AS listed_bytes FROM stage_files WHERE ends_with(path, '.jsonl'))
SELECT coalesce(l.path, e.path) AS path, listed_bytes, expected_bytes, coalesce(lines, 0) AS lines,
       CASE WHEN listed_bytes IS NULL THEN 'missing_file' WHEN expected_bytes IS NULL THEN 'missing_rows'
            WHEN listed_bytes = expected_bytes THEN 'ok' ELSE 'size_mismatch' END AS status
FROM l FULL OUTER JOIN e ON l.path = e.path
