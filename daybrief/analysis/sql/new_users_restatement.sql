SELECT run_date,
       date,
       count(*) AS new_users,
       count(*) FILTER (date = earliest) AS first_ever,
       count(*) FILTER (date > earliest) AS returners
FROM {{plans.first_dates_by_run}}
JOIN (SELECT user_id, min(date) AS earliest FROM {{operators.active_days}} GROUP BY user_id)
    USING (user_id)
WHERE date >= run_date - 8
GROUP BY run_date, date
