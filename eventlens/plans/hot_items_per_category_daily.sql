-- The three most viewed items of each category on each UTC day.
WITH v AS (
    SELECT DISTINCT seq, category_id, item_id, ts FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL AND category_id IS NOT NULL
), c AS (
    SELECT DATE '1970-01-01' + floor(epoch(ts) / 86400)::INTEGER AS day, category_id, item_id,
           count(*) AS view_count
    FROM v GROUP BY 1, 2, 3
), r AS (
    SELECT *, row_number() OVER (PARTITION BY day, category_id ORDER BY view_count DESC, item_id) AS rank FROM c
)
SELECT day, category_id, rank::INTEGER AS rank, item_id, view_count FROM r WHERE rank <= 3
