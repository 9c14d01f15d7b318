-- Per landing file: blank, malformed and valid lines and the span of valid event times.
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
), access AS (
    SELECT 'access' AS source, a.file_name, count(*) AS lines,
           count(*) FILTER (WHERE regexp_replace(a.value, '\r$', '') = '') AS blank,
           count(*) FILTER (WHERE r.reason IS NOT NULL) AS malformed,
           count(*) FILTER (WHERE r.line_id IS NOT NULL AND r.reason IS NULL) AS valid,
           min(r.ts) FILTER (WHERE r.reason IS NULL) AS min_ts, max(r.ts) FILTER (WHERE r.reason IS NULL) AS max_ts
    FROM access_log_lines a LEFT JOIN r ON a.line_id = r.line_id GROUP BY a.file_name
), bl AS (
    SELECT line_id, file_name, regexp_replace(value, '\r$', '') AS v FROM behavior_lines
), bt AS (
    SELECT *, string_split(v, ',') AS t FROM bl
), bp AS (
    SELECT file_name, v = '' AS is_blank,
           len(t) >= 5
           AND regexp_full_match(coalesce(t[1], ''), '[+-]?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL
           AND regexp_full_match(coalesce(t[2], ''), '[+-]?[0-9]+') AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL
           AND regexp_full_match(coalesce(t[3], ''), '[+-]?[0-9]+') AND TRY_CAST(t[3] AS INTEGER) IS NOT NULL
           AND regexp_full_match(coalesce(t[5], ''), '[+-]?[0-9]+')
           AND coalesce(TRY_CAST(t[5] AS BIGINT) BETWEEN -62135596800 AND 253402300799, false) AS ok,
           TRY_CAST(t[5] AS BIGINT) AS secs
    FROM bt
), behavior AS (
    SELECT 'behavior' AS source, file_name, count(*) AS lines, count(*) FILTER (WHERE is_blank) AS blank,
           count(*) FILTER (WHERE NOT is_blank AND NOT ok) AS malformed,
           count(*) FILTER (WHERE NOT is_blank AND ok) AS valid,
           to_timestamp(min(secs) FILTER (WHERE NOT is_blank AND ok)) AS min_ts,
           to_timestamp(max(secs) FILTER (WHERE NOT is_blank AND ok)) AS max_ts
    FROM bp GROUP BY file_name
)
SELECT * FROM behavior UNION ALL SELECT * FROM access
