WITH active AS {{operators.active_days}},
first_profiles AS (
    SELECT user_id, source
    FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY valid_from, version_id) = 1
), due AS (
    SELECT user_id, min(date) AS first_date, day_offset, min(date) + day_offset AS date
    FROM active, (VALUES (1), (7), (30)) AS offsets (day_offset)
    GROUP BY user_id, day_offset
)
SELECT date_trunc('week', first_date)::DATE AS cohort_week,
       coalesce(source, 'unknown') AS source,
       day_offset,
       count(*) AS eligible,
       count(active.date) AS retained,
       retained / eligible AS retention
FROM due
LEFT JOIN first_profiles ON first_profiles.user_id = due.user_id
LEFT JOIN active ON active.user_id = due.user_id AND active.date = due.date
WHERE due.date < DATE '2024-01-31'
GROUP BY 1, 2, 3
