WITH panels (subject, panel, metric) AS (
    VALUES ('App', 1, 'events_app'), ('App', 2, 'users'), ('App', 3, 'new_users'),
           ('Feed', 1, 'users_feed'), ('Feed', 2, 'views'), ('Feed', 3, 'likes'), ('Feed', 4, 'ctr'),
           ('Message', 1, 'users_message'), ('Message', 2, 'messages'), ('Message', 3, 'mpu')
), facts AS (
    SELECT * FROM {{plans.app_values}}
    UNION ALL
    SELECT date, 'new_users', new_users FROM {{plans.app_new_users_daily}}
)
SELECT lower(subject) || '_stat' AS figure,
       subject || ' statistics by the 7 days' AS figure_title,
       panel,
       label AS panel_title,
       metric,
       date,
       value
FROM panels
JOIN {{plans.app_lines}} USING (metric)
JOIN facts USING (metric)
WHERE date IN (SELECT date FROM {{plans.app_metrics_daily}})
