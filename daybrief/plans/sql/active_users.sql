SELECT date, count(DISTINCT user_id) AS users
FROM {{operators.activity}}
WHERE date IS NOT NULL
GROUP BY date
