-- Per delivered logon batch: rows, unparsed rows, rows over a day late and the worst delay in hours.
WITH p AS (
    SELECT source_file, ingest_ts, {{event_time:date}} AS event_ts FROM logon_log
)
SELECT source_file,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE event_ts IS NULL) AS BIGINT) AS unparsed_rows,
       CAST(count(*) FILTER (WHERE date_diff('microsecond', event_ts, ingest_ts) / 3600000000.0 > 24) AS BIGINT) AS late_rows,
       max(date_diff('microsecond', event_ts, ingest_ts) / 3600000000.0) AS max_delay_hours
FROM p
GROUP BY source_file
