SELECT run_date, user_id, min(date) AS date
FROM {{plans.run_dates}}
JOIN {{operators.active_days}} ON date BETWEEN run_date - 90 AND run_date - 1
GROUP BY run_date, user_id
