-- Behaviour events behind the newest time of events with a smaller offset.
WITH e AS (
    SELECT DISTINCT seq, item_id, behavior, ts FROM behavior_events WHERE ts IS NOT NULL
), m AS (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts FROM e
)
SELECT seq, item_id, behavior, ts, max_seen_ts, (epoch(max_seen_ts) - epoch(ts))::BIGINT AS lag_seconds
FROM m WHERE ts < max_seen_ts
