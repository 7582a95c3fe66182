WITH sent AS (
    SELECT DISTINCT user_id, time, list_sort([user_id, receiver_id]) AS pair
    FROM message_actions
    WHERE user_id <> receiver_id AND time IS NOT NULL
), timed AS (
    SELECT time::DATE AS date,
           pair,
           if(user_id <> lag(user_id) OVER talk,
              (epoch_us(time) - epoch_us(lag(time) OVER talk)) / 1e6, NULL) AS delay
    FROM sent
    WINDOW talk AS (PARTITION BY pair ORDER BY time, user_id)
)
SELECT date,
       count(*) AS messages,
       count(DISTINCT pair) AS conversations,
       count(delay) AS replies,
       list(delay ORDER BY delay NULLS LAST)[ceil(50 * replies / 100)::BIGINT] AS p50_seconds,
       list(delay ORDER BY delay NULLS LAST)[ceil(90 * replies / 100)::BIGINT] AS p90_seconds
FROM timed
GROUP BY date
