-- Top 3 categories by views per 1-hour window sliding by 5 minutes.
WITH v AS (
    SELECT DISTINCT seq, category_id, ts FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL AND category_id IS NOT NULL
), w AS (
    SELECT category_id, (floor(epoch(ts) / 300)::BIGINT + k) * 300 AS end_s
    FROM v CROSS JOIN range(1, 13) AS r(k)
), c AS (
    SELECT end_s, category_id, count(*) AS view_count FROM w GROUP BY end_s, category_id
), r AS (
    SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, category_id) AS rank FROM c
)
SELECT to_timestamp(end_s) AS window_end, rank::INTEGER AS rank, category_id, view_count
FROM r WHERE rank <= 3
