-- Top 3 items per 1-hour window sliding by 5 minutes, from every valid 'pv' CSV line.
WITH l AS (
    SELECT line_id, regexp_replace(value, '\r$', '') AS v FROM behavior_lines
), f AS (
    SELECT line_id, string_split(v, ',') AS t FROM l WHERE v <> ''
), p AS (
    SELECT line_id, len(t) AS n,
           CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS item_id,
           CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS INTEGER) END AS category_id,
           t[4] AS behavior,
           CASE WHEN regexp_full_match(t[5], '[+-]?[0-9]+') THEN TRY_CAST(t[5] AS BIGINT) END AS secs
    FROM f
), v AS (
    SELECT item_id, secs FROM p
    WHERE n >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
      AND secs BETWEEN -62135596800 AND 253402300799 AND behavior = 'pv'
), w AS (
    SELECT item_id, (floor(secs / 300)::BIGINT + k) * 300 AS end_s FROM v CROSS JOIN range(1, 13) AS r(k)
), c AS (
    SELECT end_s, item_id, count(*) AS view_count FROM w GROUP BY end_s, item_id
), r AS (
    SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, item_id) AS rank FROM c
)
SELECT to_timestamp(end_s) AS window_end, rank::INTEGER AS rank, item_id, view_count FROM r WHERE rank <= 3
