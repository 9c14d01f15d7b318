-- Current status per order: its latest event by time and offset, event count and first time.
WITH e AS (
    SELECT DISTINCT seq, order_id, event_type, ts FROM order_events
    WHERE order_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, seq DESC) AS rn,
           count(*) OVER (PARTITION BY order_id) AS events, min(ts) OVER (PARTITION BY order_id) AS first_ts
    FROM e
)
SELECT order_id, event_type AS last_event, ts AS last_ts, seq AS last_seq, events, first_ts FROM r WHERE rn = 1
