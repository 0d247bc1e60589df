-- Device values with null as unknown and every value outside the 25 most common as other_device.
WITH d AS (
    SELECT record_id, device_used AS raw_device, coalesce(device_used, 'unknown') AS device FROM activity_daily
),
kept AS (
    SELECT device FROM (SELECT device, count(*) AS n FROM d GROUP BY device) ORDER BY n DESC, device ASC LIMIT 25
)
SELECT record_id, raw_device,
       CASE WHEN device IN (SELECT device FROM kept) THEN device ELSE 'other_device' END AS device_used
FROM d
