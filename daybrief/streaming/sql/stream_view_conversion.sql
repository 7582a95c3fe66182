WITH acts AS (
    SELECT DISTINCT user_id, post_id, action, time
    FROM {{streaming.timely}}
    WHERE user_id IS NOT NULL AND post_id IS NOT NULL
), outcomes AS (
    SELECT time,
           EXISTS (FROM acts AS liked
                   WHERE liked.action = 'like'
                     AND liked.user_id = acts.user_id
                     AND liked.post_id = acts.post_id
                     AND liked.time BETWEEN acts.time AND acts.time + INTERVAL 10 MINUTES) AS converts
    FROM acts
    WHERE action = 'view'
)
SELECT date_trunc('hour', time) AS hour_start,
       count(*) AS views,
       count(*) FILTER (converts) AS converted,
       converted / views AS conversion
FROM outcomes
GROUP BY 1
