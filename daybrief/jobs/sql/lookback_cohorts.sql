WITH days AS (
    SELECT date, min(date) OVER (PARTITION BY user_id) AS cohort_date
    FROM {{operators.active_days}}
    WHERE date BETWEEN DATE '2023-11-02' AND DATE '2024-01-30'
), sizes AS (
    SELECT cohort_date, count(*) AS cohort_users FROM days WHERE date = cohort_date GROUP BY 1
)
SELECT cohort_date, (date - cohort_date)::INTEGER AS age, count(*) AS users, cohort_users
FROM days
JOIN sizes USING (cohort_date)
GROUP BY ALL
