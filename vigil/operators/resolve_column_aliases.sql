-- The export's loose column names replaced by canonical ones, values untouched.
SELECT "Employee" AS user_id, "Timestamp" AS activity_date, "logon_hour" AS login_hour,
       "files_accessed" AS file_access_count, "emails_sent" AS email_sent_count, "PC" AS device_used,
       "malicious" AS anomaly_label, "Notes" AS "Notes"
FROM activity_export
