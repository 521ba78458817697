-- Files, bytes, empty files, leftovers and markers per stage folder.
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, count(*) AS files, sum(length)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE length = 0) AS empty_files,
       count(*) FILTER (WHERE ends_with(regexp_extract(path, '([^/]*)$', 1), '.tmp')) AS temp_files,
       count(*) FILTER (WHERE starts_with(regexp_extract(path, '([^/]*)$', 1), '_')) AS marker_files,
       max(modified_at) AS last_modified
FROM stage_files GROUP BY 1
