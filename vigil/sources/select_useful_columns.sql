-- Columns of the raw logs whose lower-cased name is canonical or a known loose name, else the first twelve.
WITH cols AS (
    SELECT table_name, column_name, CAST(ordinal_position - 1 AS INTEGER) AS position
    FROM information_schema.columns WHERE table_name IN ('logon_log', 'email_log')
),
useful AS (
    SELECT * FROM cols WHERE lower(column_name) IN (
        'user_id', 'activity_date', 'login_hour', 'file_access_count', 'email_sent_count', 'device_used',
        'session_duration_minutes', 'failed_login_attempts', 'anomaly_label',
        'user', 'username', 'employee', 'employee_id', 'actor',
        'date', 'day', 'timestamp', 'datetime', 'event_date',
        'hour', 'logon_hour', 'login_time_hour',
        'file_count', 'files_accessed', 'file_accesses',
        'emails_sent', 'email_count', 'email_activity',
        'device', 'pc', 'machine', 'device_type',
        'label', 'malicious', 'insider_threat', 'is_malicious', 'target',
        'attachments', 'size', 'content_length', 'activity')
)
SELECT * FROM useful
UNION ALL
SELECT * FROM cols WHERE position < 12 AND table_name NOT IN (SELECT table_name FROM useful)
