-- Per category and UTC day: counts of each known behaviour, distinct buyers and purchases per view.
WITH e AS (
    SELECT DISTINCT seq, category_id, user_id, behavior, ts FROM behavior_events
    WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND category_id IS NOT NULL AND ts IS NOT NULL
), c AS (
    SELECT category_id, DATE '1970-01-01' + floor(epoch(ts) / 86400)::INTEGER AS day,
           count(*) FILTER (WHERE behavior = 'pv') AS views,
           count(*) FILTER (WHERE behavior = 'cart') AS carts,
           count(*) FILTER (WHERE behavior = 'fav') AS favs,
           count(*) FILTER (WHERE behavior = 'buy') AS buys,
           count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
    FROM e GROUP BY 1, 2
)
SELECT *, CASE WHEN views > 0 THEN buys / views END::DOUBLE AS buy_rate FROM c
