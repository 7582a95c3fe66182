SELECT date,
       if(date < DATE '2024-01-31' - 90, 'summary', 'raw') AS tier,
       if(tier = 'raw', count(*), count(DISTINCT [user_id])) AS stored_rows,
       count(*) AS log_rows,
       count(DISTINCT user_id) AS users,
       count(user_id) FILTER (action = 'view') AS views,
       count(user_id) FILTER (action = 'like') AS likes,
       count(user_id) FILTER (service = 'message') AS messages
FROM {{jobs.activity_daily_load}}
WHERE date IS NOT NULL
GROUP BY date
