-- Logon and email events pooled and rolled up per user and day.
WITH e AS (
    SELECT "user", event_ts, pc, is_failed, malicious, CAST(NULL AS DOUBLE) AS attachments, 0 AS is_email
    FROM ({{ingest_logon_log}})
    UNION ALL
    SELECT "user", event_ts, pc, 0, CAST(NULL AS DOUBLE), attachments, 1 FROM ({{ingest_email_log}})
),
ranked_pc AS (
    SELECT "user", CAST(event_ts AS DATE) AS d, coalesce(pc, 'unknown') AS pc,
           row_number() OVER (PARTITION BY "user", CAST(event_ts AS DATE)
                              ORDER BY count(*) DESC, coalesce(pc, 'unknown') ASC) AS r
    FROM e GROUP BY 1, 2, 3
)
SELECT e."user" AS user_id, CAST(CAST(e.event_ts AS DATE) AS TIMESTAMP) AS activity_date,
       CAST(round_even(quantile_cont(hour(e.event_ts), 0.5), 0) AS INTEGER) AS login_hour,
       coalesce(sum(e.attachments), 0) AS file_access_count,
       CAST(sum(e.is_email) AS DOUBLE) AS email_sent_count,
       any_value(p.pc) AS device_used,
       CAST(NULL AS DOUBLE) AS session_duration_minutes,
       CAST(sum(e.is_failed) AS DOUBLE) AS failed_login_attempts,
       CAST(max(e.malicious) AS INTEGER) AS anomaly_label
FROM e JOIN ranked_pc p ON p."user" = e."user" AND p.d = CAST(e.event_ts AS DATE) AND p.r = 1
GROUP BY e."user", CAST(e.event_ts AS DATE)
