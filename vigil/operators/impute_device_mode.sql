-- Raw device values with nulls filled by the most common non-null training device (ties to the smaller).
WITH train AS (
    SELECT * FROM activity_daily
    WHERE anomaly_label = 0 OR NOT EXISTS (SELECT 1 FROM activity_daily WHERE anomaly_label = 0)
),
fill AS (
    SELECT device_used AS device FROM train WHERE device_used IS NOT NULL
    GROUP BY device_used ORDER BY count(*) DESC, device_used ASC LIMIT 1
)
SELECT record_id, coalesce(device_used, (SELECT device FROM fill)) AS device_used FROM activity_daily
