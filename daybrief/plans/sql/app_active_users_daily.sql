SELECT * FROM {{plans.active_users}}
WHERE date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30'
ORDER BY date
