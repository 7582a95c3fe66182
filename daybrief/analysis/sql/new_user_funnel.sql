WITH first_week AS (
    SELECT *, min(time) OVER (PARTITION BY user_id) AS started
    FROM {{operators.identified}}
    QUALIFY time < started + INTERVAL 168 HOURS
), viewing AS (
    SELECT *, min(time) FILTER (action = 'view') OVER (PARTITION BY user_id) AS first_view
    FROM first_week
), liking AS (
    SELECT *,
           min(time) FILTER (action = 'like' AND time >= first_view)
               OVER (PARTITION BY user_id) AS first_like
    FROM viewing
)
SELECT started::DATE AS cohort_date,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (first_view IS NOT NULL) AS viewed,
       count(DISTINCT user_id) FILTER (first_like IS NOT NULL) AS liked,
       count(DISTINCT user_id) FILTER (service = 'message' AND time >= first_like) AS messaged
FROM liking
GROUP BY 1
