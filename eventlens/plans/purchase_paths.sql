-- Every view, cart or favourite goes to the next purchase of that user and item, found by comparing with all of them.
WITH e AS (
    SELECT DISTINCT seq, user_id, item_id, behavior, ts FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
), b AS (SELECT * FROM e WHERE behavior = 'buy'), owned AS (
    SELECT e.behavior, e.ts, (SELECT min(struct_pack(ts := b.ts, seq := b.seq)) FROM b
        WHERE b.user_id = e.user_id AND b.item_id = e.item_id AND (b.ts, b.seq) > (e.ts, e.seq)) AS buy
    FROM e WHERE e.behavior <> 'buy'
)
SELECT b.seq AS buy_seq, b.user_id, b.item_id, b.ts AS buy_ts, count(*) FILTER (o.behavior = 'pv') AS views,
       count(*) FILTER (o.behavior = 'cart') AS carts, count(*) FILTER (o.behavior = 'fav') AS favs,
       min(o.ts) FILTER (o.behavior = 'pv') AS first_view_ts
FROM b LEFT JOIN owned o ON o.buy.seq = b.seq GROUP BY ALL
