-- Clean email events with attachment counts read as decimals.
WITH p AS (
    SELECT *, {{event_time:date}} AS event_ts FROM email_log
)
SELECT id, event_ts, "user", pc,
       CASE WHEN regexp_full_match(trim(attachments, E' \t\n\r\f\v'), '[+-]?(\d+(\.\d*)?|\.\d+)')
            THEN CAST(trim(attachments, E' \t\n\r\f\v') AS DOUBLE) END AS attachments,
       size, ingest_ts, source_file
FROM p
WHERE event_ts IS NOT NULL AND "user" IS NOT NULL
