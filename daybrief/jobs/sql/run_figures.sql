WITH seen AS (
    SELECT date, service AS counted, row_count FROM {{jobs.report_input_audit}}
    UNION ALL
    SELECT date, 'new users', new_users FROM {{plans.app_new_users_daily}}
)
SELECT *, (SELECT list(seen ORDER BY date, counted) FROM seen) AS inputs
FROM (SELECT 'feed' AS report, metric, value FROM {{plans.feed_scorecard}}
      UNION ALL
      SELECT 'app', metric, value FROM {{plans.app_scorecard}})
