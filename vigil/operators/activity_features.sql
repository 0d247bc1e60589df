-- Seventeen behaviour features per activity record, with the device capped to the 25 most common values.
WITH a AS (
    SELECT record_id, user_id, activity_date, login_hour,
           CASE WHEN isnan(file_access_count) THEN NULL ELSE file_access_count END AS file_access_count,
           CASE WHEN isnan(email_sent_count) THEN NULL ELSE email_sent_count END AS email_sent_count,
           device_used,
           CASE WHEN isnan(session_duration_minutes) THEN NULL ELSE session_duration_minutes END AS session_duration_minutes,
           CASE WHEN isnan(failed_login_attempts) THEN NULL ELSE failed_login_attempts END AS failed_login_attempts,
           anomaly_label
    FROM activity_daily
),
device_counts AS (
    SELECT coalesce(device_used, 'unknown') AS device, count(*) AS n FROM a GROUP BY 1
),
kept AS (
    SELECT device FROM device_counts ORDER BY n DESC, device ASC LIMIT 25
),
baselines AS (
    SELECT user_id,
           avg(file_access_count) AS user_avg_file_access,
           avg(email_sent_count) AS user_avg_email_sent,
           avg(CAST(login_hour AS DOUBLE)) AS user_avg_login_hour,
           CAST(count(DISTINCT activity_date) AS BIGINT) AS user_activity_days
    FROM a GROUP BY user_id
)
SELECT a.record_id, a.user_id, a.activity_date, a.login_hour, a.file_access_count, a.email_sent_count,
       CASE WHEN coalesce(a.device_used, 'unknown') IN (SELECT device FROM kept)
            THEN coalesce(a.device_used, 'unknown') ELSE 'other_device' END AS device_used,
       a.session_duration_minutes, a.failed_login_attempts, a.anomaly_label,
       CASE WHEN isodow(a.activity_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN a.login_hour < 8 OR a.login_hour > 18 THEN 1 ELSE 0 END AS off_hours_activity,
       CAST(least(abs(a.login_hour - 9), abs(a.login_hour - 17)) AS DOUBLE) AS login_hour_deviation,
       coalesce(a.file_access_count, 0) + coalesce(a.email_sent_count, 0) AS daily_activity_volume,
       coalesce(a.file_access_count, 0) / (coalesce(a.email_sent_count, 0) + 1) AS files_per_email_ratio,
       b.user_avg_file_access, b.user_avg_email_sent, b.user_avg_login_hour, b.user_activity_days,
       coalesce(a.file_access_count, 0) - coalesce(b.user_avg_file_access, 0) AS file_access_user_delta,
       coalesce(a.email_sent_count, 0) - coalesce(b.user_avg_email_sent, 0) AS email_sent_user_delta,
       abs(coalesce(CAST(a.login_hour AS DOUBLE), 12) - coalesce(b.user_avg_login_hour, 12)) AS login_hour_user_delta
FROM a LEFT JOIN baselines b ON a.user_id = b.user_id
