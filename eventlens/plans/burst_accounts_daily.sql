-- Per user and UTC day of a burst's first failure: bursts, failures in them and the largest burst.
WITH e AS (
    SELECT DISTINCT seq, user_id, ip, event_type, ts, epoch_us(ts) AS us FROM login_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), f AS (
    SELECT *, min(us) OVER (PARTITION BY user_id ORDER BY us RANGE BETWEEN 2000000 PRECEDING AND CURRENT ROW)
              + 2000000 AS fire_us
    FROM e
), b AS (
    SELECT user_id, fire_us, count(*) AS failures, min(us) AS first_us FROM f
    WHERE event_type = 'fail' GROUP BY user_id, fire_us HAVING count(*) >= 2
)
SELECT user_id, DATE '1970-01-01' + floor(first_us / 86400000000)::INTEGER AS day, count(*) AS bursts,
       sum(failures)::BIGINT AS failures, max(failures) AS max_failures
FROM b GROUP BY 1, 2
