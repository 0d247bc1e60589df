-- Each user's record count, mean files, emails and login hour, and distinct active dates.
SELECT user_id,
       CAST(count(*) AS BIGINT) AS records,
       avg(CASE WHEN isnan(file_access_count) THEN NULL ELSE file_access_count END) AS user_avg_file_access,
       avg(CASE WHEN isnan(email_sent_count) THEN NULL ELSE email_sent_count END) AS user_avg_email_sent,
       avg(CAST(login_hour AS DOUBLE)) AS user_avg_login_hour,
       CAST(count(DISTINCT activity_date) AS BIGINT) AS user_activity_days
FROM activity_daily
GROUP BY user_id
