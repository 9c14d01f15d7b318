-- Distinct login records marked valid or rejected.
SELECT DISTINCT seq, user_id, ip, event_type, ts,
       CASE WHEN user_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('fail', 'success')
            THEN 'valid' ELSE 'rejected' END AS status
FROM login_events
