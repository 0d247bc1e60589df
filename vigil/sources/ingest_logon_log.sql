-- Clean logon events: rows with a parseable event time and a user, every delivery kept.
WITH p AS (
    SELECT *, {{event_time:date}} AS event_ts FROM logon_log
)
SELECT id, event_ts, "user", pc, activity,
       CASE WHEN lower(activity) = 'failed' THEN 1 ELSE 0 END AS is_failed,
       malicious, ingest_ts, source_file
FROM p
WHERE event_ts IS NOT NULL AND "user" IS NOT NULL
