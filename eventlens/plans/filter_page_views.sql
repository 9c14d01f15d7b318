-- Distinct page-view records: behaviour exactly 'pv', item and time present.
SELECT DISTINCT seq, user_id, item_id, category_id, behavior, ts FROM behavior_events
WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
