-- A failure immediately preceded, in the user's order, by a failure less than 2 seconds earlier.
WITH e AS (
    SELECT DISTINCT seq, user_id, ip, event_type, ts, epoch_us(ts) AS us FROM login_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), p AS (
    SELECT *, lag(event_type) OVER w AS prev_type, lag(ts) OVER w AS prev_ts, lag(seq) OVER w AS prev_seq,
           lag(us) OVER w AS prev_us
    FROM e WINDOW w AS (PARTITION BY user_id ORDER BY us, seq)
)
SELECT user_id, ip, event_type, ts, seq, prev_seq AS first_seq, prev_ts AS first_ts,
       user_id::VARCHAR || '+' || coalesce(ip, '') || '+' || event_type AS alert
FROM p WHERE event_type = 'fail' AND prev_type = 'fail' AND us - prev_us < 2000000
