-- Per user and UTC day: views, distinct items viewed, first and last view time.
WITH v AS (
    SELECT DISTINCT seq, user_id, item_id, ts FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT user_id, DATE '1970-01-01' + floor(epoch(ts) / 86400)::INTEGER AS day, count(*) AS views,
       count(DISTINCT item_id) AS items, min(ts) AS first_ts, max(ts) AS last_ts
FROM v GROUP BY 1, 2
