-- Per item: counts of each known behaviour, distinct viewers and purchases per view.
WITH e AS (
    SELECT DISTINCT seq, item_id, user_id, behavior FROM behavior_events
    WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND item_id IS NOT NULL AND ts IS NOT NULL
), c AS (
    SELECT item_id,
           count(*) FILTER (WHERE behavior = 'pv') AS views,
           count(*) FILTER (WHERE behavior = 'cart') AS carts,
           count(*) FILTER (WHERE behavior = 'fav') AS favs,
           count(*) FILTER (WHERE behavior = 'buy') AS buys,
           count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers
    FROM e GROUP BY item_id
)
SELECT *, CASE WHEN views > 0 THEN buys / views END::DOUBLE AS buy_rate FROM c
