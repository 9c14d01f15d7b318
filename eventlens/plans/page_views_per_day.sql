-- Page views and distinct viewing users per UTC day.
WITH v AS (
    SELECT DISTINCT seq, user_id, ts FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
)
SELECT DATE '1970-01-01' + floor(epoch(ts) / 86400)::INTEGER AS day, count(*) AS page_views,
       count(DISTINCT user_id) AS visitors
FROM v GROUP BY 1
