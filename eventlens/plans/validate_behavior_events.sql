-- Distinct behaviour records marked valid or rejected.
SELECT DISTINCT seq, user_id, item_id, category_id, behavior, ts,
       CASE WHEN user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
                 AND behavior IN ('pv', 'cart', 'fav', 'buy') THEN 'valid' ELSE 'rejected' END AS status
FROM behavior_events
