-- A failure immediately preceded, in the address's order, by a failure less than 2 seconds earlier.
WITH e AS (
    SELECT DISTINCT seq, user_id, ip, event_type, ts, epoch_us(ts) AS us FROM login_events
    WHERE ip IS NOT NULL AND ts IS NOT NULL
), p AS (
    SELECT *, lag(event_type) OVER w AS prev_type, lag(user_id) OVER w AS prev_user, lag(seq) OVER w AS prev_seq,
           lag(us) OVER w AS prev_us
    FROM e WINDOW w AS (PARTITION BY ip ORDER BY us, seq)
)
SELECT ip, user_id, ts, seq, prev_seq AS first_seq, prev_user AS first_user_id
FROM p WHERE event_type = 'fail' AND prev_type = 'fail' AND us - prev_us < 2000000
