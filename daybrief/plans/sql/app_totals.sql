SELECT *, events + messages AS events_app
FROM {{plans.active_users}}
LEFT JOIN {{plans.feed_engagement}} USING (date)
LEFT JOIN {{plans.message_engagement}} USING (date)
