SELECT service, user_id, post_id, action, time, date
FROM {{operators.activity}}
WHERE date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30'
