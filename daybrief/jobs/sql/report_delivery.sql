WITH runs AS (
    FROM {{plans.run_dates}} WHERE run_date BETWEEN DATE '2024-01-27' AND DATE '2024-01-31'
), shown AS (
    SELECT run_date, 'feed' AS report, date FROM runs, {{plans.feed_summary}}
    UNION
    SELECT run_date, 'app', date
    FROM runs
    JOIN {{plans.first_dates_by_run}} USING (run_date)
    JOIN {{plans.app_totals}} USING (date)
    WHERE events_app IS NOT NULL
), ready AS (
    SELECT run_date, report, count(*) AS days
    FROM shown
    WHERE run_date - date BETWEEN 1 AND 8
    GROUP BY run_date, report
    HAVING count(*) FILTER (run_date - date IN (1, 2, 8)) = 3
), texts AS (
    SELECT date + 1 AS run_date, 'feed' AS report, text FROM {{plans.feed_texts}}
    UNION ALL
    SELECT date + 1, report, text FROM {{plans.app_texts}}
), figures (report, seq, subject, panels) AS (
    VALUES ('feed', 1, 'Feed', 4),
           ('app', 1, 'App', 3), ('app', 2, 'Feed', 4), ('app', 3, 'Message', 3)
)
SELECT run_date, report, 0 AS seq, 'text' AS kind, 'report' AS name, text AS body,
       0::BIGINT AS points, 1 AS attempt
FROM ready
JOIN texts USING (run_date, report)
UNION ALL
SELECT run_date, report, seq, 'figure', lower(subject) || '_stat',
       subject || ' statistics by the 7 days', panels * days, 2
FROM ready
JOIN figures USING (report)
