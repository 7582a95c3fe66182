WITH per_user AS (
    SELECT date, count(*) FILTER (action = 'view') AS v, count(*) FILTER (action = 'like') AS l
    FROM {{operators.identified}}
    WHERE action IN ('view', 'like')
    GROUP BY date, user_id
), rates AS (
    SELECT date, sum(l) / sum(v) AS r FROM per_user GROUP BY date HAVING sum(v) > 0
), errors AS (
    SELECT date,
           count(*) AS users,
           100 * r AS ctr,
           100 * sqrt(users / nullif(users - 1, 0) * sum((l - r * v) ^ 2)) / sum(v) AS std_error
    FROM per_user
    JOIN rates USING (date)
    GROUP BY date, r
), days AS (
    SELECT * REPLACE (if(std_error < 1e-9, 0, std_error) AS std_error) FROM errors
)
SELECT days.*,
       abs(days.ctr - base.ctr) > 1.96 * sqrt(days.std_error ^ 2 + base.std_error ^ 2) AS week_shift
FROM days
LEFT JOIN days AS base ON base.date = days.date - 7
