SELECT service, user_id, min(date) AS first_date
FROM {{operators.identified}}
GROUP BY service, user_id
