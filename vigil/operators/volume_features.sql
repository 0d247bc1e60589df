-- Total file and email volume and the files-per-email ratio, nulls counted as 0.
WITH a AS (
    SELECT record_id,
           coalesce(CASE WHEN isnan(file_access_count) THEN NULL ELSE file_access_count END, 0) AS files,
           coalesce(CASE WHEN isnan(email_sent_count) THEN NULL ELSE email_sent_count END, 0) AS emails
    FROM activity_daily
)
SELECT record_id, files + emails AS daily_activity_volume, files / (emails + 1) AS files_per_email_ratio
FROM a
