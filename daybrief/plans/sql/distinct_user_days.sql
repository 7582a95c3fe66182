SELECT user_id,
       date,
       count(*) FILTER (service = 'feed') AS feed_rows,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes,
       count(DISTINCT post_id) AS posts,
       count(*) FILTER (service = 'message') AS messages
FROM {{operators.identified}}
GROUP BY user_id, date
