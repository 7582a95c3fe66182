SELECT date,
       unnest(['events_app', 'users', 'users_feed', 'posts', 'views', 'likes', 'ctr', 'lpu',
               'users_message', 'messages', 'mpu']) AS metric,
       unnest([events_app, users, users_feed, posts, views, likes, ctr, lpu,
               users_message, messages, mpu]::DOUBLE[]) AS value
FROM {{plans.app_totals}}
