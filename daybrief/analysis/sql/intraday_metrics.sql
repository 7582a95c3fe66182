WITH slots AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, time) AS slot_start,
           count(DISTINCT user_id) AS users,
           count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes,
           count(*) FILTER (service = 'message') AS messages,
           (100 * likes) / nullif(views, 0) AS ctr
    FROM {{operators.identified}}
    GROUP BY 1
)
SELECT slots.*,
       (slots.users - day_ago.users) / nullif(day_ago.users, 0) AS users_change_day,
       (slots.users - week_ago.users) / nullif(week_ago.users, 0) AS users_change_week,
       (slots.views - day_ago.views) / nullif(day_ago.views, 0) AS views_change_day,
       (slots.views - week_ago.views) / nullif(week_ago.views, 0) AS views_change_week
FROM slots
LEFT JOIN slots AS day_ago ON day_ago.slot_start = slots.slot_start - INTERVAL 24 HOURS
LEFT JOIN slots AS week_ago ON week_ago.slot_start = slots.slot_start - INTERVAL 168 HOURS
