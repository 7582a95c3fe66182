WITH covered AS (
    SELECT *,
           time::DATE AS date,
           least(greatest(date + 8, DATE '2024-01-28'), DATE '2024-01-31') AS run_date
    FROM feed_actions
)
SELECT date,
       run_date,
       count(DISTINCT user_id) AS users,
       count(user_id) FILTER (action = 'view') AS views,
       count(user_id) FILTER (action = 'like') AS likes,
       (likes / nullif(views, 0)) * 100 AS ctr
FROM covered
WHERE date < run_date AND loaded_at < run_date + INTERVAL 11 HOURS
GROUP BY date, run_date
