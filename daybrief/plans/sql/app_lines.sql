SELECT *
FROM (VALUES (1, 'App', 'events_app', 'Events'),
             (2, 'App', 'users', 'DAU'),
             (3, 'App', 'new_users', 'New users'),
             (4, 'Feed', 'users_feed', 'DAU'),
             (5, 'Feed', 'posts', 'Posts'),
             (6, 'Feed', 'views', 'Views'),
             (7, 'Feed', 'likes', 'Likes'),
             (8, 'Feed', 'ctr', 'CTR'),
             (9, 'Feed', 'lpu', 'Likes per user'),
             (10, 'Message', 'users_message', 'DAU'),
             (11, 'Message', 'messages', 'Messages'),
             (12, 'Message', 'mpu', 'Messages per user'))
    AS lines (line, section, metric, label)
