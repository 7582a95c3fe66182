SELECT DISTINCT date,
       date + 1 AS run_date,
       date - 1 AS day_ago,
       date - 7 AS week_ago,
       date - 7 AS window_start,
       date - 89 AS lookback_start
FROM {{operators.activity}}
WHERE date IS NOT NULL
