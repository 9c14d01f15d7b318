-- Per UTC hour of creation: creates, successes, timeouts and the success rate.
WITH e AS (
    SELECT DISTINCT seq, order_id, event_type, ts FROM order_events WHERE order_id IS NOT NULL AND ts IS NOT NULL
), c AS (
    SELECT * FROM e WHERE event_type = 'create'
), p AS (
    SELECT * FROM e WHERE event_type = 'pay'
), j AS (
    SELECT c.order_id, c.seq AS create_seq, c.ts AS create_ts, p.seq AS pay_seq, p.ts AS pay_ts,
           row_number() OVER (PARTITION BY c.seq ORDER BY p.ts, p.seq) AS rn
    FROM c LEFT JOIN p ON p.order_id = c.order_id AND (p.ts > c.ts OR (p.ts = c.ts AND p.seq > c.seq))
), o AS (
    SELECT order_id, create_seq, create_ts, pay_seq, pay_ts,
           coalesce(epoch_us(pay_ts) - epoch_us(create_ts) < 15000000, false) AS matched
    FROM j WHERE rn = 1
)
SELECT to_timestamp(floor(epoch(create_ts) / 3600) * 3600) AS hour_start, count(*) AS creates,
       count(*) FILTER (WHERE matched) AS successes, count(*) FILTER (WHERE NOT matched) AS timeouts,
       (count(*) FILTER (WHERE matched) / count(*))::DOUBLE AS success_rate
FROM o GROUP BY 1
