-- Weekend and off-hours flags and the login hour's distance from the working day's edges.
SELECT record_id,
       CASE WHEN isodow(activity_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN login_hour < 8 OR login_hour > 18 THEN 1 ELSE 0 END AS off_hours_activity,
       CAST(least(abs(login_hour - 9), abs(login_hour - 17)) AS DOUBLE) AS login_hour_deviation
FROM activity_daily
