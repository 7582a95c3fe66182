WITH active AS (SELECT * FROM {{operators.active_days}} WHERE date < DATE '2024-01-31'),
first_days AS (SELECT * FROM active EXCEPT SELECT user_id, date + 1 FROM active),
so_far AS (
    SELECT active.*, first_days.date AS began, active.date - first_days.date + 1 AS streak
    FROM active
    ASOF JOIN first_days ON first_days.user_id = active.user_id AND active.date >= first_days.date
)
SELECT user_id,
       count(*) AS active_days,
       max(streak) AS longest_streak,
       first(began ORDER BY streak DESC, began) AS longest_start,
       coalesce(max(streak) FILTER (date = DATE '2024-01-30'), 0) AS current_streak
FROM so_far
GROUP BY user_id
