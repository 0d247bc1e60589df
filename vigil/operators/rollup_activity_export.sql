-- The activity export rolled up per user and day through the bulk-upload cleaning rules.
WITH t AS (
    SELECT "Employee" AS user_id,
           {{event_time:"Timestamp"}} AS ts,
           trim("logon_hour", E' \t\n\r\f\v') AS h, trim("files_accessed", E' \t\n\r\f\v') AS f,
           trim("emails_sent", E' \t\n\r\f\v') AS e, trim("malicious", E' \t\n\r\f\v') AS m, "PC" AS pc
    FROM activity_export
),
e AS (
    SELECT user_id, ts,
           coalesce(CASE WHEN regexp_full_match(h, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trunc(CAST(h AS DOUBLE)) AS INTEGER) END,
                    hour(ts)) AS hour,
           coalesce(CASE WHEN regexp_full_match(f, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(f AS DOUBLE) END, 0) AS files,
           coalesce(CASE WHEN regexp_full_match(e, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(e AS DOUBLE) END, 1) AS emails,
           coalesce(pc, 'unknown') AS device,
           CASE WHEN regexp_full_match(m, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(m AS DOUBLE) END AS label
    FROM t WHERE ts IS NOT NULL AND user_id IS NOT NULL
),
ranked AS (
    SELECT user_id, CAST(ts AS DATE) AS d, device,
           row_number() OVER (PARTITION BY user_id, CAST(ts AS DATE) ORDER BY count(*) DESC, device ASC) AS r
    FROM e GROUP BY 1, 2, 3
)
SELECT e.user_id, CAST(CAST(e.ts AS DATE) AS TIMESTAMP) AS activity_date,
       CAST(round_even(quantile_cont(e.hour, 0.5), 0) AS INTEGER) AS login_hour,
       sum(e.files) AS file_access_count, sum(e.emails) AS email_sent_count,
       any_value(r.device) AS device_used,
       CAST(NULL AS DOUBLE) AS session_duration_minutes,
       CAST(0 AS DOUBLE) AS failed_login_attempts,
       CAST(trunc(max(e.label)) AS INTEGER) AS anomaly_label
FROM e JOIN ranked r ON r.user_id = e.user_id AND r.d = CAST(e.ts AS DATE) AND r.r = 1
GROUP BY e.user_id, CAST(e.ts AS DATE)
