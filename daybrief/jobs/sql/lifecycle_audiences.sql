WITH visits AS (
    SELECT DISTINCT user_id, service, DATE '2024-01-31' - date AS age
    FROM {{operators.identified}}
    WHERE age BETWEEN 1 AND 90
), users AS (
    SELECT user_id,
           count(DISTINCT age) FILTER (age <= 8) AS window_days,
           count(DISTINCT age) FILTER (age BETWEEN 9 AND 36) AS month_days,
           bool_or(age > 8) AS came_before,
           bool_or(age > 8 AND service = 'message') AS wrote_before,
           bool_or(age <= 8 AND service = 'feed') AS reads,
           bool_or(age <= 8 AND service = 'message') AS writes
    FROM visits
    GROUP BY user_id
)
SELECT 'new' AS audience, user_id FROM users WHERE window_days > 0 AND NOT came_before
UNION ALL
SELECT 'returned', user_id FROM users WHERE window_days > 0 AND came_before AND month_days = 0
UNION ALL
SELECT 'regular', user_id FROM users WHERE window_days >= 4
UNION ALL
SELECT 'lapsed', user_id FROM users WHERE month_days >= 4 AND window_days = 0
UNION ALL
SELECT 'feed_only', user_id FROM users WHERE reads AND NOT writes
UNION ALL
SELECT 'messenger_only', user_id FROM users WHERE writes AND NOT reads
UNION ALL
SELECT 'took_up_messenger', user_id FROM users WHERE writes AND came_before AND NOT wrote_before
