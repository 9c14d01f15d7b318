-- Spread the smallest account over shared addresses, one step a round, until no pair is new.
WITH RECURSIVE f AS (
  SELECT date_trunc('hour', ts) AS hour_start, user_id, ip, count(DISTINCT seq) AS failures FROM login_events
  WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
l AS (SELECT DISTINCT a.hour_start, a.user_id, b.user_id AS other FROM f a JOIN f b USING (hour_start, ip)),
r AS (SELECT * FROM l UNION SELECT r.hour_start, r.user_id, l.other FROM r JOIN l ON l.hour_start = r.hour_start AND l.user_id = r.other),
g AS (SELECT hour_start, user_id, min(other) AS group_id FROM r GROUP BY ALL),
s AS (SELECT hour_start, group_id, count(DISTINCT user_id) AS group_accounts, count(DISTINCT ip) AS group_addresses
      FROM g JOIN f USING (hour_start, user_id) GROUP BY ALL)
SELECT hour_start, user_id, group_id, sum(failures)::BIGINT AS failures, group_accounts, group_addresses
FROM g JOIN s USING (hour_start, group_id) JOIN f USING (hour_start, user_id) WHERE group_accounts > 1 GROUP BY ALL
