SELECT date + 1 AS run_date, report, 0 AS seq, 'text' AS kind, 'report' AS name, text AS body,
       0::BIGINT AS points
FROM {{plans.feed_report_text}}
UNION ALL
SELECT DATE '2024-01-31', 'feed', 1, 'figure', 'feed_stat', 'Feed statistics by the 7 days', count(*)
FROM {{plans.feed_chart_series}}
