WITH days AS (SELECT * EXCLUDE (viewers) FROM {{analysis.post_days}} WHERE post_id IS NOT NULL)
SELECT days.*,
       (days.views - day_ago.views) / nullif(day_ago.views, 0) AS views_change_day,
       (days.views - week_ago.views) / nullif(week_ago.views, 0) AS views_change_week,
       (days.likes - day_ago.likes) / nullif(day_ago.likes, 0) AS likes_change_day,
       (days.likes - week_ago.likes) / nullif(week_ago.likes, 0) AS likes_change_week
FROM days
LEFT JOIN days AS day_ago ON day_ago.post_id = days.post_id AND day_ago.date = days.date - 1
LEFT JOIN days AS week_ago ON week_ago.post_id = days.post_id AND week_ago.date = days.date - 7
