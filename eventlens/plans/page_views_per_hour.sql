-- Page views and distinct viewing users per UTC hour.
WITH v AS (
    SELECT DISTINCT seq, user_id, ts FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
)
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS page_views,
       count(DISTINCT user_id) AS visitors
FROM v GROUP BY 1
