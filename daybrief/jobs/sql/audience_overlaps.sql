WITH members AS MATERIALIZED (FROM {{jobs.lifecycle_audiences}}),
names AS (
    SELECT unnest(['new', 'returned', 'regular', 'lapsed', 'feed_only', 'messenger_only',
                   'took_up_messenger']) AS name
)
SELECT a.name AS audience,
       b.name AS other,
       count(own.user_id) AS users,
       count(others.user_id) AS shared
FROM names AS a
CROSS JOIN names AS b
LEFT JOIN members AS own ON own.audience = a.name
LEFT JOIN members AS others ON others.audience = b.name AND others.user_id = own.user_id
GROUP BY a.name, b.name
