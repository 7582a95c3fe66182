WITH acts AS (
    SELECT DISTINCT user_id, time, date_trunc('hour', time) AS hour FROM {{operators.identified}}
), nearby AS (
    SELECT user_id, time, unnest([hour, hour + INTERVAL 1 HOUR]) AS hour FROM acts
), online AS (
    SELECT moments.time, count(DISTINCT nearby.user_id) AS users
    FROM (SELECT DISTINCT time, hour FROM acts) AS moments
    JOIN nearby USING (hour)
    WHERE nearby.time <= moments.time AND nearby.time > moments.time - INTERVAL 5 MINUTES
    GROUP BY moments.time
)
SELECT time::DATE AS date,
       max(users) AS peak_users,
       first(time ORDER BY users DESC, time) AS peak_time
FROM online
GROUP BY 1
