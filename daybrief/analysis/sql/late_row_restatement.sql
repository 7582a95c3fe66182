WITH acts AS (
    SELECT *, service = 'message' OR action IN ('view', 'like') AS is_event
    FROM {{operators.identified}}
), covered AS (
    SELECT 'app' AS report, * FROM acts
    UNION ALL
    SELECT 'feed', * FROM acts WHERE service = 'feed'
)
SELECT run_id,
       report,
       date,
       count(DISTINCT user_id) FILTER (loaded_at < started_at) AS users_seen,
       count(DISTINCT user_id) AS users_final,
       count(*) FILTER (is_event AND loaded_at < started_at) AS events_seen,
       count(*) FILTER (is_event) AS events_final,
       (events_final - events_seen) / nullif(events_final, 0) AS missed_share
FROM (SELECT *, run_date - 1 AS date FROM report_runs WHERE report IN ('feed', 'app'))
LEFT JOIN covered USING (report, date)
GROUP BY run_id, report, date
