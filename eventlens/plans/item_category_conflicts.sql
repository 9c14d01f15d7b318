-- Items whose rows carry two or more categories, with the most common one.
WITH e AS (
    SELECT DISTINCT seq, item_id, category_id FROM behavior_events
    WHERE item_id IS NOT NULL AND category_id IS NOT NULL
), p AS (
    SELECT item_id, category_id, count(*) AS n FROM e GROUP BY 1, 2
)
SELECT item_id, list(category_id ORDER BY category_id) AS categories, sum(n)::BIGINT AS rows,
       first(category_id ORDER BY n DESC, category_id) AS top_category
FROM p GROUP BY item_id HAVING count(*) >= 2
