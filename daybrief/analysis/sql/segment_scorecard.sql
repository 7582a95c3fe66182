WITH versions AS (
    SELECT user_id, valid_from, country
    FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id, valid_from ORDER BY version_id DESC) = 1
), daily AS (
    SELECT date,
           coalesce(country, 'unknown') AS country,
           count(DISTINCT acts.user_id) AS users,
           count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes
    FROM {{operators.identified}} AS acts
    ASOF LEFT JOIN versions ON versions.user_id = acts.user_id AND acts.time >= versions.valid_from
    WHERE service = 'feed'
    GROUP BY 1, 2
), facts AS (
    SELECT date,
           country,
           unnest(['users', 'views', 'likes', 'ctr']) AS metric,
           unnest([users, views, likes, (likes / nullif(views, 0)) * 100]) AS value
    FROM daily
)
SELECT facts.*,
       (value - day_ago) / nullif(day_ago, 0) AS change_day,
       (value - week_ago) / nullif(week_ago, 0) AS change_week
FROM facts
LEFT JOIN (SELECT date + 1 AS date, country, metric, value AS day_ago FROM facts)
    USING (date, country, metric)
LEFT JOIN (SELECT date + 7 AS date, country, metric, value AS week_ago FROM facts)
    USING (date, country, metric)
