-- All pairs of a purchase and a guessed login in the hour before it; the latest login is kept.
WITH e AS (
    SELECT DISTINCT seq, user_id, ip, event_type, ts FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), p AS (
    SELECT *, lag(event_type) OVER w AS prev_type, lag(ts) OVER w AS prev_ts
    FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
), guessed AS (
    SELECT * FROM p WHERE event_type = 'success' AND prev_type = 'fail' AND epoch_us(ts) - epoch_us(prev_ts) < 2000000
), b AS (
    SELECT DISTINCT seq, user_id, item_id, ts FROM behavior_events
    WHERE behavior = 'buy' AND user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT b.seq AS buy_seq, b.user_id, b.item_id, b.ts AS buy_ts, g.seq AS login_seq, g.ts AS login_ts, g.ip
FROM b JOIN guessed g ON g.user_id = b.user_id AND epoch_us(b.ts) - epoch_us(g.ts) BETWEEN 0 AND 3599999999
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY g.ts DESC, g.seq DESC) = 1
