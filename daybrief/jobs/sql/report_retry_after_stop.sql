WITH attempts (run_date, started_at) AS (
    VALUES (DATE '2024-01-30', TIMESTAMP '2024-01-30 11:00:00'),
           (DATE '2024-01-31', TIMESTAMP '2024-01-31 11:05:00')
), seen AS (
    SELECT *, date = min(date) OVER (PARTITION BY run_date, user_id) AS is_first
    FROM attempts
    JOIN {{operators.activity}} ON loaded_at < started_at
                               AND date BETWEEN run_date - 90 AND run_date - 1
), app AS (
    SELECT run_date, date,
           count(DISTINCT user_id) AS users,
           nullif(count(DISTINCT user_id) FILTER (is_first), 0) AS new_users
    FROM seen GROUP BY ALL
), feed AS (
    SELECT run_date, date,
           count(DISTINCT user_id) AS users_feed,
           count(DISTINCT post_id) AS posts,
           count(user_id) FILTER (action = 'view') AS views,
           count(user_id) FILTER (action = 'like') AS likes
    FROM seen WHERE service = 'feed' GROUP BY ALL
), messenger AS (
    SELECT run_date, date, count(DISTINCT user_id) AS users_message, count(user_id) AS messages
    FROM seen WHERE service = 'message' GROUP BY ALL
), facts AS (
    SELECT run_date,
           run_date - date AS age,
           unnest(['events_app', 'users', 'new_users', 'users_feed', 'posts', 'views', 'likes',
                   'ctr', 'lpu',
                   'users_message', 'messages', 'mpu']) AS metric,
           unnest([views + likes + messages, users, new_users, users_feed, posts, views, likes,
                   (100 * likes) / nullif(views, 0), likes / nullif(users_feed, 0),
                   users_message, messages, messages / nullif(users_message, 0)]) AS fact
    FROM app
    LEFT JOIN feed USING (run_date, date)
    LEFT JOIN messenger USING (run_date, date)
), picked AS (
    SELECT run_date, metric,
           max(fact) FILTER (age = 1) AS value,
           max(fact) FILTER (age = 2 AND metric <> 'events_app') AS day_ago,
           max(fact) FILTER (age = 8 AND metric <> 'events_app') AS week_ago
    FROM (SELECT * FROM attempts, {{plans.app_lines}})
    LEFT JOIN facts USING (run_date, metric)
    GROUP BY ALL
)
SELECT run_date, metric, value,
       (value - day_ago) / nullif(day_ago, 0) AS change_day,
       (value - week_ago) / nullif(week_ago, 0) AS change_week,
       4::BIGINT AS outbox_items
FROM picked
