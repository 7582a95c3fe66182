WITH active AS (
    SELECT DISTINCT user_id, date, days_back
    FROM {{operators.identified}}, (VALUES (1), (7)) AS offsets (days_back)
), earlier AS (
    SELECT user_id, date + days_back AS date, days_back FROM active
)
SELECT date,
       days_back,
       count(active.user_id) AS users,
       count(earlier.user_id) AS users_before,
       count(*) FILTER (active.user_id = earlier.user_id) AS retained,
       count(*) FILTER (earlier.user_id IS NULL) AS gained,
       count(*) FILTER (active.user_id IS NULL) AS lost
FROM active
FULL JOIN earlier USING (user_id, date, days_back)
WHERE date BETWEEN DATE '2023-11-02' AND DATE '2024-01-30'
GROUP BY ALL
