-- Typed behaviour rows, one per valid CSV line.
WITH l AS (
    SELECT line_id, regexp_replace(value, '\r$', '') AS v FROM behavior_lines
), f AS (
    SELECT line_id, string_split(v, ',') AS t FROM l WHERE v <> ''
), p AS (
    SELECT line_id, t, len(t) AS n,
           CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS item_id,
           CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS INTEGER) END AS category_id,
           t[4] AS behavior,
           CASE WHEN regexp_full_match(t[5], '[+-]?[0-9]+') THEN TRY_CAST(t[5] AS BIGINT) END AS secs
    FROM f
)
SELECT line_id, user_id, item_id, category_id, behavior, to_timestamp(secs) AS ts
FROM p
WHERE n >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND secs BETWEEN -62135596800 AND 253402300799
