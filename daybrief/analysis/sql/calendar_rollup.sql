WITH periods AS (
    SELECT grain,
           date_trunc(grain, date)::DATE AS period_start,
           count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (service = 'feed') AS users_feed,
           count(DISTINCT user_id) FILTER (service = 'message') AS users_message,
           count(DISTINCT post_id) AS posts,
           count(user_id) FILTER (action = 'view') AS views,
           count(user_id) FILTER (action = 'like') AS likes,
           count(user_id) FILTER (service = 'message') AS messages,
           (100 * likes) / nullif(views, 0) AS ctr
    FROM {{operators.activity}}, (VALUES ('week'), ('month'), ('year')) AS grains (grain)
    WHERE date IS NOT NULL
    GROUP BY 1, 2
)
SELECT periods.*, (periods.users - base.users) / nullif(base.users, 0) AS users_change
FROM periods
LEFT JOIN periods AS base
    ON base.grain = periods.grain
   AND base.period_start = date_trunc(periods.grain, periods.period_start - 1)
