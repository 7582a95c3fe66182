WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS week_start, true AS active
    FROM {{operators.active_days}}
), compared AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY user_id) AS is_first
    FROM weeks
    FULL JOIN (SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM weeks)
        USING (user_id, week_start)
)
SELECT week_start,
       count(active) AS active_users,
       count(active) FILTER (is_first) AS new_users,
       count(active) FILTER (was_active) AS retained,
       count(active) FILTER (NOT is_first AND was_active IS NULL) AS resurrected,
       count(*) FILTER (active IS NULL) AS churned
FROM compared
GROUP BY week_start
HAVING active_users > 0
