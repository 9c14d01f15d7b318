-- Offsets delivered more than once, per source table.
SELECT 'behavior_events' AS source, seq, count(*) AS copies FROM behavior_events GROUP BY seq HAVING count(*) >= 2
UNION ALL
SELECT 'login_events', seq, count(*) FROM login_events GROUP BY seq HAVING count(*) >= 2
UNION ALL
SELECT 'order_events', seq, count(*) FROM order_events GROUP BY seq HAVING count(*) >= 2
