-- Daily counts of the audit log by kind of entry.
SELECT CAST(log_time AS DATE) AS log_date,
       count(*) FILTER (WHERE log_item = 'API call') AS api_calls,
       count(*) FILTER (WHERE log_description = 'File created') AS files_created,
       count(*) FILTER (WHERE log_description = 'File overwritten') AS files_overwritten,
       count(*) FILTER (WHERE log_item = 'Error') AS errors,
       count(*) FILTER (WHERE log_item = 'Wait') AS waits,
       count(*) FILTER (WHERE log_item = 'Timeout') AS timeouts
FROM audit_log GROUP BY 1
