-- Each record's capped device and its slot in the training vocabulary (infrequent slot or null otherwise).
WITH f AS (
    SELECT * FROM ({{activity_features}})
),
vocab AS (
    SELECT * FROM ({{device_vocabulary}})
)
SELECT f.record_id, f.device_used,
       coalesce((SELECT slot FROM vocab WHERE vocab.category = f.device_used),
                (SELECT slot FROM vocab WHERE is_infrequent)) AS device_slot
FROM f
