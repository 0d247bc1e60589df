-- Every distinct logon with the logoff that ends it, if it comes within a day and before the next logon.
WITH e AS (
    SELECT DISTINCT "user" AS user_id, coalesce(pc, 'unknown') AS device_used, lower(activity) AS kind, event_ts
    FROM ({{ingest_logon_log}})
    WHERE lower(activity) IN ('logon', 'logoff')
), s AS (
    SELECT user_id, device_used, event_ts AS session_start,
           min(event_ts) FILTER (WHERE kind = 'logoff') OVER later AS next_logoff,
           min(event_ts) FILTER (WHERE kind = 'logon') OVER later AS next_logon, kind
    FROM e
    WINDOW later AS (PARTITION BY user_id, device_used ORDER BY event_ts
                     RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING)
), c AS (
    SELECT user_id, device_used, session_start,
           CASE WHEN next_logoff <= session_start + INTERVAL 24 HOUR AND (next_logon IS NULL OR next_logon >= next_logoff)
                THEN next_logoff END AS session_end
    FROM s WHERE kind = 'logon'
)
SELECT *, date_diff('microsecond', session_start, session_end) / 60000000.0 AS session_duration_minutes FROM c
