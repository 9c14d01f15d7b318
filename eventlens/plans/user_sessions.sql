WITH events AS (
    SELECT DISTINCT seq, user_id, behavior, ts FROM behavior_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM events
), numbered AS (
    SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
    count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
    count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, visit
