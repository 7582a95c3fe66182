WITH facts AS (
    SELECT run_date, date, metric, value FROM {{plans.run_dates}}, {{plans.app_values}}
    UNION ALL
    SELECT run_date, date, 'new_users', count(*) FROM {{plans.first_dates_by_run}} GROUP BY 1, 2
), picked AS (
    SELECT run_date,
           metric,
           max(value) FILTER (date = run_date - 1) AS value,
           max(value) FILTER (date = run_date - 2 AND metric <> 'events_app') AS day_ago,
           max(value) FILTER (date = run_date - 8 AND metric <> 'events_app') AS week_ago
    FROM facts
    GROUP BY run_date, metric
)
SELECT run_date,
       section,
       metric,
       value,
       (value - day_ago) / nullif(day_ago, 0) AS change_day,
       (value - week_ago) / nullif(week_ago, 0) AS change_week
FROM (SELECT * FROM {{plans.run_dates}}, {{plans.app_lines}})
LEFT JOIN picked USING (run_date, metric)
