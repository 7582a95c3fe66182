SELECT date,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (service = 'feed') AS users_feed,
       count(DISTINCT user_id) FILTER (service = 'message') AS users_message
FROM {{operators.identified}}
GROUP BY date
