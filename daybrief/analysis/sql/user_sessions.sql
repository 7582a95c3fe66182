WITH paused AS (
    SELECT *, time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTES AS opens
    FROM {{operators.identified}}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM paused
)
SELECT user_id,
       min(time) AS session_start,
       max(time) AS session_end,
       count(*) FILTER (service = 'feed') AS feed_rows,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (service = 'message') AS messages
FROM numbered
GROUP BY user_id, visit
