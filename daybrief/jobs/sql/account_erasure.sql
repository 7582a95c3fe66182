WITH listed AS (SELECT user_id FROM {{analysis.burst_accounts}}),
marked AS (
    SELECT *,
           coalesce(user_id IN (FROM listed), false) AS is_erased,
           coalesce(receiver_id IN (FROM listed), false) AS is_cleared
    FROM {{jobs.activity_daily_load}}
)
SELECT date,
       count(*) FILTER (is_erased) AS rows_deleted,
       count(*) FILTER (is_cleared AND NOT is_erased) AS receivers_cleared,
       count(DISTINCT user_id) FILTER (NOT is_erased) AS users,
       count(user_id) FILTER (NOT is_erased AND action = 'view') AS views,
       count(user_id) FILTER (NOT is_erased AND action = 'like') AS likes,
       count(user_id) FILTER (NOT is_erased AND service = 'message') AS messages
FROM marked
WHERE date IS NOT NULL
GROUP BY date
