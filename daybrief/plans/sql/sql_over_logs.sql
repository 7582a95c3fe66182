SELECT isodow(time)::INT AS weekday,
       hour(time)::INT AS hour,
       count(*) FILTER (service = 'feed') AS feed_rows,
       count(*) FILTER (service = 'message') AS message_rows,
       count(DISTINCT user_id) AS users
FROM {{operators.identified}}
GROUP BY 1, 2
