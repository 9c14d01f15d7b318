-- Top 3 items per behaviour and 1-hour window sliding by 5 minutes.
WITH v AS (
    SELECT DISTINCT seq, behavior, item_id, ts FROM behavior_events
    WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND item_id IS NOT NULL AND ts IS NOT NULL
), w AS (
    SELECT behavior, item_id, (floor(epoch(ts) / 300)::BIGINT + k) * 300 AS end_s
    FROM v CROSS JOIN range(1, 13) AS r(k)
), c AS (
    SELECT behavior, end_s, item_id, count(*) AS event_count FROM w GROUP BY behavior, end_s, item_id
), r AS (
    SELECT *, row_number() OVER (PARTITION BY behavior, end_s ORDER BY event_count DESC, item_id) AS rank FROM c
)
SELECT behavior, to_timestamp(end_s) AS window_end, rank::INTEGER AS rank, item_id, event_count
FROM r WHERE rank <= 3
