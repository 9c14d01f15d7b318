-- Behaviour CSV lines that are neither blank nor valid, with the first fault found.
WITH l AS (
    SELECT line_id, file_name, line_no, value, regexp_replace(value, '\r$', '') AS v FROM behavior_lines
), f AS (
    SELECT *, string_split(v, ',') AS t FROM l WHERE v <> ''
), p AS (
    SELECT *, len(t) AS n,
           CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS item_id,
           CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS INTEGER) END AS category_id,
           CASE WHEN regexp_full_match(t[5], '[+-]?[0-9]+') THEN TRY_CAST(t[5] AS BIGINT) END AS secs
    FROM f
), r AS (
    SELECT line_id, file_name, line_no, value,
           CASE WHEN n < 5 THEN 'fewer than five fields'
                WHEN user_id IS NULL THEN 'user_id is not a bigint'
                WHEN item_id IS NULL THEN 'item_id is not a bigint'
                WHEN category_id IS NULL THEN 'category_id is not an int'
                WHEN secs IS NULL THEN 'time is not a bigint'
                WHEN secs NOT BETWEEN -62135596800 AND 253402300799 THEN 'time outside years 1 to 9999'
           END AS reason
    FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL
