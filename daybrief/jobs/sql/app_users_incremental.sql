WITH known AS (
    SELECT *, date = min(date) OVER (PARTITION BY run_date, user_id) AS is_first
    FROM (VALUES (DATE '2024-01-29'), (DATE '2024-01-30'), (DATE '2024-01-31')) AS runs (run_date)
    JOIN {{operators.identified}} ON loaded_at < run_date + INTERVAL 11 HOURS
                                 AND date BETWEEN run_date - 90 AND run_date - 1
)
SELECT run_date,
       date,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (is_first) AS new_users
FROM known
WHERE date >= run_date - 8
GROUP BY run_date, date
