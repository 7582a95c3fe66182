SELECT time::DATE AS date,
       count(DISTINCT user_id) AS users,
       count(user_id) FILTER (action = 'view') AS views,
       count(user_id) FILTER (action = 'like') AS likes,
       (likes / nullif(views, 0)) * 100 AS ctr
FROM feed_actions
WHERE time IS NOT NULL
GROUP BY 1
