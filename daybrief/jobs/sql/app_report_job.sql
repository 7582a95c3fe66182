SELECT date + 1 AS run_date, report, 0 AS seq, 'text' AS kind, 'report' AS name, text AS body,
       0::BIGINT AS points
FROM {{plans.app_report_text}}
UNION ALL
SELECT DATE '2024-01-31', 'app', seq, 'figure', figure, subject || ' statistics by the 7 days',
       count(panel)
FROM (VALUES (1, 'app_stat', 'App'), (2, 'feed_stat', 'Feed'), (3, 'message_stat', 'Message'))
    AS figures (seq, figure, subject)
LEFT JOIN {{plans.app_chart_series}} USING (figure)
GROUP BY seq, figure, subject
