-- Events, distinct users and distinct items per UTC day and behaviour as written.
WITH e AS (
    SELECT DISTINCT seq, user_id, item_id, behavior, ts FROM behavior_events
    WHERE ts IS NOT NULL AND behavior IS NOT NULL
)
SELECT DATE '1970-01-01' + floor(epoch(ts) / 86400)::INTEGER AS day, behavior, count(*) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
FROM e GROUP BY 1, 2
