WITH numbered AS (
    SELECT 'feed' AS service, user_id, time, loaded_at,
           action IS NULL OR action NOT IN ('view', 'like') AS is_other,
           row_number() OVER (PARTITION BY user_id, post_id, action, time, os ORDER BY loaded_at) AS n
    FROM feed_actions
    UNION ALL
    SELECT 'message', user_id, time, loaded_at,
           false,
           row_number() OVER (PARTITION BY user_id, time, receiver_id, os ORDER BY loaded_at)
    FROM message_actions
)
SELECT service,
       loaded_at::DATE AS load_date,
       count(*) AS row_count,
       count(*) FILTER (user_id IS NULL) AS null_users,
       count(*) FILTER (time IS NULL) AS null_times,
       count(*) FILTER (is_other) AS other_actions,
       count(*) FILTER (n > 1) AS repeats,
       count(*) FILTER (time > loaded_at) AS future_times,
       count(*) FILTER (loaded_at >= time::DATE + INTERVAL 35 HOURS) AS missed_report
FROM numbered
GROUP BY 1, 2
