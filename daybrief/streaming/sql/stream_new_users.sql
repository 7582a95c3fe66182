SELECT user_id, time AS first_time, service AS first_service, date >= DATE '2024-01-23' AS is_new
FROM {{operators.identified}}
WHERE date BETWEEN DATE '2023-11-02' AND DATE '2024-01-30'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, service) = 1
