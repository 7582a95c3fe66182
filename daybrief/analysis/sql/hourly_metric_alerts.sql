WITH hourly AS (
    SELECT hour_start,
           count(DISTINCT user_id) AS users,
           count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes,
           count(*) FILTER (service = 'message') AS messages
    FROM range(TIMESTAMP '2023-10-09', TIMESTAMP '2024-02-01', INTERVAL 1 HOUR) AS clock (hour_start)
    LEFT JOIN {{operators.identified}} ON date_trunc('hour', time) = hour_start
    GROUP BY hour_start
), facts AS (
    SELECT hour_start,
           unnest(['users', 'views', 'likes', 'messages']) AS metric,
           unnest([users, views, likes, messages]) AS value
    FROM hourly
), histories AS (
    SELECT hour_start + to_days(back::INT) AS hour_start,
           metric,
           list(value::DOUBLE ORDER BY value) AS history
    FROM facts, range(1, 15) AS offsets (back)
    GROUP BY 1, 2
)
SELECT facts.*,
       history[4] - 1.5 * (history[11] - history[4]) AS low,
       history[11] + 1.5 * (history[11] - history[4]) AS high,
       if(value < low, 'down', 'up') AS direction
FROM facts
JOIN histories USING (hour_start, metric)
WHERE hour_start >= TIMESTAMP '2023-10-23' AND value NOT BETWEEN low AND high
