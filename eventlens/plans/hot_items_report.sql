-- The fixed text block of each window's top 3 items.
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
SELECT to_timestamp(end_s) AS window_end,
       repeat('=', 20) || chr(10) || '时间：' || strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S')
       || '.0' || chr(10)
       || string_agg('No' || rank || ':  商品ID=' || item_id || '  浏览量=' || view_count || chr(10), '' ORDER BY rank)
       || repeat('=', 21) || chr(10) || chr(10) AS report
FROM r WHERE rank <= 3 GROUP BY end_s
