-- Each record's signed file and email distance and absolute hour distance from its user's means.
WITH f AS (
    SELECT * FROM ({{activity_features}})
)
SELECT record_id, user_id, file_access_user_delta, email_sent_user_delta, login_hour_user_delta FROM f
