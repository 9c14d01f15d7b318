-- One row per arrival offset; copies share every column.
SELECT DISTINCT seq, user_id, item_id, category_id, behavior, ts FROM behavior_events
