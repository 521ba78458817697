-- Campaign sync files directly under their folder.
SELECT path, length, modified_at FROM stage_files
WHERE starts_with(path, 'sync/campaigns/') AND strpos(substr(path, 16), '/') = 0 AND ends_with(path, '.jsonl')
