-- Views per item in every 1-hour window sliding by 5 minutes, labelled by window end.
WITH v AS (
    SELECT DISTINCT seq, item_id, ts FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
), w AS (
    SELECT item_id, (floor(epoch(ts) / 300)::BIGINT + k) * 300 AS end_s
    FROM v CROSS JOIN range(1, 13) AS r(k)
)
SELECT to_timestamp(end_s) AS window_end, item_id, count(*) AS view_count FROM w GROUP BY end_s, item_id
