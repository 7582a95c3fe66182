SELECT run_date - 1 AS date, section, metric, value, change_day, change_week
FROM {{plans.app_scorecards}}
WHERE run_date = DATE '2024-01-31'
