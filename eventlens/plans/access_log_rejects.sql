-- Access-log lines that are neither blank nor valid, with the first fault found.
WITH l AS (
    SELECT line_id, file_name, line_no, value, regexp_replace(value, '\r$', '') AS v FROM access_log_lines
), f AS (
    SELECT *, string_split(v, ' ') AS t FROM l WHERE v <> ''
), c AS (
    SELECT *, len(t) AS n,
           regexp_full_match(coalesce(t[4], ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}') AS clock_ok,
           regexp_full_match(coalesce(t[5], ''), '[+-][0-9]{4}') AS offset_ok
    FROM f
), p AS (
    SELECT *,
           CASE WHEN clock_ok AND substr(t[4], 12, 2)::INT < 24 AND substr(t[4], 15, 2)::INT < 60
                     AND substr(t[4], 18, 2)::INT < 60 AND substr(t[4], 7, 4)::INT >= 1
                THEN try_strptime(t[4], '%d/%m/%Y:%H:%M:%S') END AS local_ts,
           CASE WHEN offset_ok THEN (CASE WHEN t[5][1] = '-' THEN -1 ELSE 1 END)
                * (substr(t[5], 2, 2)::INT * 3600 + substr(t[5], 4, 2)::INT * 60) END AS off_s
    FROM c
), r AS (
    SELECT *, to_timestamp(epoch(local_ts::TIMESTAMP) - off_s) AS ts,
           CASE WHEN n < 7 THEN 'fewer than seven tokens'
                WHEN NOT clock_ok THEN 'time is not dd/MM/yyyy:HH:mm:ss'
                WHEN NOT offset_ok THEN 'offset is not [+-]HHMM'
                WHEN local_ts IS NULL THEN 'time is not a calendar date and clock time'
                WHEN t[6] = '' THEN 'empty method'
                WHEN t[7] = '' THEN 'empty url'
           END AS reason
    FROM p
)
SELECT line_id, file_name, line_no, value, reason FROM r WHERE reason IS NOT NULL
