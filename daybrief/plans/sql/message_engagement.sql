SELECT time::DATE AS date,
       count(DISTINCT user_id) AS users_message,
       count(user_id) AS messages,
       messages / nullif(users_message, 0) AS mpu
FROM message_actions
WHERE time IS NOT NULL
GROUP BY 1
