-- Per address: failures flushed by the same 2-second timer; one row per burst of two or more.
WITH e AS (
    SELECT DISTINCT seq, user_id, ip, event_type, ts, epoch_us(ts) AS us FROM login_events
    WHERE ip IS NOT NULL AND ts IS NOT NULL
), f AS (
    SELECT *, min(us) OVER (PARTITION BY ip ORDER BY us RANGE BETWEEN 2000000 PRECEDING AND CURRENT ROW)
              + 2000000 AS fire_us
    FROM e
), m AS (
    SELECT *, count(*) OVER (PARTITION BY ip, fire_us) AS failures,
           count(DISTINCT user_id) OVER (PARTITION BY ip, fire_us) AS users,
           row_number() OVER (PARTITION BY ip, fire_us ORDER BY us, seq) AS rn
    FROM f WHERE event_type = 'fail'
)
SELECT ip, user_id, ts, seq, failures, users, to_timestamp(fire_us / 1000000) AS fire_ts
FROM m WHERE failures >= 2 AND rn = 1
