-- Pairs of a user and a day, joined with the user's first day.
WITH d AS (SELECT DISTINCT user_id, ts::DATE AS day FROM behavior_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY ALL),
n AS (SELECT first_day, count(*) AS new_users FROM f GROUP BY ALL)
SELECT first_day, date_diff('day', first_day, day)::INT AS days_later, new_users, count(*) AS active_users,
       count(*)::DOUBLE / new_users AS retention
FROM d JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY first_day, day, new_users
