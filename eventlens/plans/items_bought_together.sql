-- The baskets joined with themselves.
WITH b AS (
    SELECT DISTINCT user_id, item_id, date_trunc('day', ts) AS day FROM behavior_events
    WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
), n AS (
    SELECT x.item_id, y.item_id AS other_item_id, count(*) AS baskets
    FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.item_id <> y.item_id GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY baskets DESC, other_item_id)::INT AS rank, other_item_id, baskets
FROM n QUALIFY rank <= 3
