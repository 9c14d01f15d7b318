-- First failure of each user with two or more failures overall.
WITH e AS (
    SELECT DISTINCT seq, user_id, ip, event_type, ts, epoch_us(ts) AS us FROM login_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), m AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS failures,
           row_number() OVER (PARTITION BY user_id ORDER BY us, seq) AS rn
    FROM e WHERE event_type = 'fail'
)
SELECT user_id, ip, ts, seq, failures FROM m WHERE failures >= 2 AND rn = 1
