SELECT user_id,
       bool_or(service = 'feed') AS in_feed,
       bool_or(service = 'message') AS in_messages,
       count(DISTINCT date) = 8 AS came_every_day
FROM {{operators.identified}}
WHERE date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30'
GROUP BY user_id
