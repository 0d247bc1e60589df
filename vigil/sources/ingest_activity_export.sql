-- The activity export mapped onto the typed canonical columns, every row kept.
WITH t AS (
    SELECT "Employee", "Timestamp", "PC", "Notes",
           trim("logon_hour", E' \t\n\r\f\v') AS h, trim("files_accessed", E' \t\n\r\f\v') AS f,
           trim("emails_sent", E' \t\n\r\f\v') AS e, trim("malicious", E' \t\n\r\f\v') AS m
    FROM activity_export
)
SELECT "Employee" AS user_id,
       {{event_time:"Timestamp"}} AS activity_date,
       CASE WHEN regexp_full_match(h, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trunc(CAST(h AS DOUBLE)) AS INTEGER) END AS login_hour,
       CASE WHEN regexp_full_match(f, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(f AS DOUBLE) END AS file_access_count,
       CASE WHEN regexp_full_match(e, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(e AS DOUBLE) END AS email_sent_count,
       "PC" AS device_used,
       CAST(NULL AS DOUBLE) AS session_duration_minutes,
       CAST(NULL AS DOUBLE) AS failed_login_attempts,
       CASE WHEN regexp_full_match(m, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trunc(CAST(m AS DOUBLE)) AS INTEGER) END AS anomaly_label,
       "Notes" AS "Notes"
FROM t
