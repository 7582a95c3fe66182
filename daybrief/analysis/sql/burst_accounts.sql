WITH acts AS (SELECT * FROM {{operators.identified}} WHERE service = 'feed'),
counted AS (
    SELECT user_id,
           time,
           count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(time)
                          RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS actions
    FROM (SELECT DISTINCT user_id, post_id, action, time FROM acts)
), peaks AS (
    SELECT user_id, max(actions) AS peak_actions, first(time ORDER BY actions DESC, time) AS peak_start
    FROM counted
    GROUP BY user_id
    HAVING peak_actions >= 20
)
SELECT user_id,
       peak_actions,
       peak_start,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes
FROM peaks
JOIN acts USING (user_id)
GROUP BY ALL
