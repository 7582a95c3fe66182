WITH needed AS (
    SELECT DISTINCT report, run_date, series, run_date - back AS date
    FROM report_runs,
         (VALUES ('feed'), ('message'), ('active_users'), ('new_users')) AS kinds (series),
         (VALUES (1), (2), (8)) AS offsets (back)
    WHERE report = 'app' OR (report = 'feed' AND series = 'feed')
), first_dates AS (
    SELECT run_date, min(date) AS date
    FROM (SELECT DISTINCT run_date FROM report_runs)
    JOIN {{operators.active_days}} ON date BETWEEN run_date - 90 AND run_date - 1
    GROUP BY run_date, user_id
), checked AS (
    SELECT *,
           if(series = 'new_users',
              EXISTS (FROM first_dates AS f WHERE f.run_date = needed.run_date
                                              AND f.date = needed.date),
              EXISTS (FROM {{operators.activity}} AS a
                      WHERE a.date = needed.date
                        AND needed.series IN (a.service, 'active_users'))) AS present
    FROM needed
)
SELECT *, bool_and(present) OVER (PARTITION BY report, run_date) AS ready FROM checked
