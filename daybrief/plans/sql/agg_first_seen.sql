SELECT user_id,
       min(date) FILTER (service = 'feed') AS first_feed_date,
       min(date) FILTER (service = 'message') AS first_message_date,
       min(date) AS first_date,
       min(date) >= DATE '2024-01-23' AS is_new
FROM {{operators.identified}}
WHERE date BETWEEN DATE '2023-11-02' AND DATE '2024-01-30'
GROUP BY user_id
