WITH active AS {{operators.active_days}},
members AS (
    SELECT user_id, min(date) AS cohort_date, count(*) OVER (PARTITION BY min(date)) AS cohort_size
    FROM active
    GROUP BY user_id
)
SELECT cohort_date,
       (date - cohort_date)::INT AS day_offset,
       cohort_size,
       count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM active
JOIN members USING (user_id)
GROUP BY 1, 2, 3
