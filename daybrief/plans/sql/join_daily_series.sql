SELECT *
FROM {{plans.feed_engagement_daily}}
JOIN {{plans.message_engagement_daily}} USING (date)
JOIN {{plans.app_new_users_daily}} USING (date)
JOIN {{plans.app_active_users_daily}} USING (date)
