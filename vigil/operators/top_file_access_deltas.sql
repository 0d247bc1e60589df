-- The ten records furthest above their user's mean file access, ties to the smaller record id.
WITH f AS (
    SELECT * FROM ({{activity_features}})
)
SELECT CAST(row_number() OVER (ORDER BY file_access_user_delta DESC, record_id ASC) AS INTEGER) AS rank,
       record_id, user_id, activity_date, file_access_count, user_avg_file_access, file_access_user_delta
FROM f
ORDER BY file_access_user_delta DESC, record_id ASC
LIMIT 10
