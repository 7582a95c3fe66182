SELECT service, user_id, post_id, action, time, date
FROM {{operators.activity}}
WHERE date BETWEEN DATE '2023-11-02' AND DATE '2024-01-30'
