-- Per address and UTC hour: attempts, failures and distinct accounts tried.
WITH e AS (
    SELECT DISTINCT seq, user_id, ip, event_type, ts, epoch_us(ts) AS us FROM login_events
    WHERE ip IS NOT NULL AND ts IS NOT NULL
)
SELECT ip, to_timestamp(floor(us / 3600000000) * 3600) AS hour_start, count(*) AS attempts,
       count(*) FILTER (WHERE event_type = 'fail') AS failures, count(DISTINCT user_id) AS accounts
FROM e GROUP BY 1, 2
