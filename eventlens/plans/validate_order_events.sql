-- Distinct order records marked valid or rejected.
SELECT DISTINCT seq, order_id, event_type, ts,
       CASE WHEN order_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay', 'modify', 'cancel')
            THEN 'valid' ELSE 'rejected' END AS status
FROM order_events
