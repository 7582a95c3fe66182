SELECT recent.date,
       recent.users,
       earlier.users AS users_before,
       (recent.users - earlier.users) / nullif(earlier.users, 0) AS growth,
       new_users / nullif(recent.users, 0) AS new_share,
       users_feed + users_message - recent.users AS users_of_both
FROM {{plans.app_metrics_daily}} AS recent
LEFT JOIN {{plans.active_users}} AS earlier ON earlier.date = recent.date - 28
