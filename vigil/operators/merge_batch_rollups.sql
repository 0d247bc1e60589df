-- Logon events rolled up per delivered batch, then merged per user and day.
WITH e AS (
    SELECT * FROM ({{ingest_logon_log}})
),
batch_pc AS (
    SELECT source_file, "user", CAST(event_ts AS DATE) AS d, coalesce(pc, 'unknown') AS pc,
           row_number() OVER (PARTITION BY source_file, "user", CAST(event_ts AS DATE)
                              ORDER BY count(*) DESC, coalesce(pc, 'unknown') ASC) AS r
    FROM e GROUP BY 1, 2, 3, 4
),
partials AS (
    SELECT e.source_file, e."user", CAST(e.event_ts AS DATE) AS d,
           quantile_cont(hour(e.event_ts), 0.5) AS batch_hour,
           sum(e.is_failed) AS batch_failed, any_value(p.pc) AS batch_device, max(e.malicious) AS batch_label
    FROM e JOIN batch_pc p ON p.source_file = e.source_file AND p."user" = e."user"
                          AND p.d = CAST(e.event_ts AS DATE) AND p.r = 1
    GROUP BY e.source_file, e."user", CAST(e.event_ts AS DATE)
),
merged_pc AS (
    SELECT "user", d, batch_device,
           row_number() OVER (PARTITION BY "user", d ORDER BY count(*) DESC, batch_device ASC) AS r
    FROM partials GROUP BY 1, 2, 3
)
SELECT p."user" AS user_id, CAST(p.d AS TIMESTAMP) AS activity_date,
       CAST(round_even(quantile_cont(p.batch_hour, 0.5), 0) AS INTEGER) AS login_hour,
       CAST(0 AS DOUBLE) AS file_access_count, CAST(0 AS DOUBLE) AS email_sent_count,
       any_value(m.batch_device) AS device_used,
       CAST(NULL AS DOUBLE) AS session_duration_minutes,
       CAST(sum(p.batch_failed) AS DOUBLE) AS failed_login_attempts,
       CAST(max(p.batch_label) AS INTEGER) AS anomaly_label
FROM partials p JOIN merged_pc m ON m."user" = p."user" AND m.d = p.d AND m.r = 1
GROUP BY p."user", p.d
