-- Per user and UTC day: attempts, failures, successes and distinct addresses.
WITH e AS (
    SELECT DISTINCT seq, user_id, ip, event_type, ts, epoch_us(ts) AS us FROM login_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, DATE '1970-01-01' + floor(us / 86400000000)::INTEGER AS day, count(*) AS attempts,
       count(*) FILTER (WHERE event_type = 'fail') AS failures,
       count(*) FILTER (WHERE event_type = 'success') AS successes, count(DISTINCT ip) AS ips
FROM e GROUP BY 1, 2
