-- Top 3 items per 1-hour window sliding by 5 minutes, from distinct page-view records.
WITH v AS (
    SELECT DISTINCT seq, item_id, ts FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
), w AS (
    SELECT item_id, (floor(epoch(ts) / 300)::BIGINT + k) * 300 AS end_s
    FROM v CROSS JOIN range(1, 13) AS r(k)
), c AS (
    SELECT end_s, item_id, count(*) AS view_count FROM w GROUP BY end_s, item_id
), r AS (
    SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, item_id) AS rank FROM c
)
SELECT to_timestamp(end_s) AS window_end, rank::INTEGER AS rank, item_id, view_count
FROM r WHERE rank <= 3
