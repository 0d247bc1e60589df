-- Device slots over training records: categories in value order, rare ones sharing a last slot past 25.
WITH f AS (
    SELECT * FROM ({{activity_features}})
),
train AS (
    SELECT device_used FROM f
    WHERE anomaly_label = 0 OR NOT EXISTS (SELECT 1 FROM f WHERE anomaly_label = 0)
),
counts AS (
    SELECT device_used AS device, count(*) AS n,
           row_number() OVER (ORDER BY count(*) DESC, device_used ASC) AS pos,
           count(*) OVER () AS distinct_values
    FROM train GROUP BY device_used
),
slotted AS (
    SELECT CASE WHEN distinct_values <= 25 OR pos <= 24 THEN device END AS category, n FROM counts
)
SELECT CAST(CASE WHEN category IS NULL THEN (SELECT count(*) FROM slotted WHERE category IS NOT NULL)
                 ELSE (SELECT count(*) FROM slotted s2 WHERE s2.category < s.category) END AS INTEGER) AS slot,
       category, category IS NULL AS is_infrequent, CAST(sum(n) AS BIGINT) AS training_records
FROM slotted s
GROUP BY category
