WITH stored AS (SELECT user_id, post_id, action, time FROM feed_actions),
missing AS (
    SELECT user_id, post_id, action, time FROM {{jobs.feed_export_ingest}} WHERE status = 'ok'
    EXCEPT
    SELECT * FROM stored
)
SELECT time::DATE AS date,
       count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added,
       count(DISTINCT user_id) AS users,
       count(user_id) FILTER (action = 'view') AS views,
       count(user_id) FILTER (action = 'like') AS likes
FROM (SELECT *, false AS added FROM stored UNION ALL SELECT *, true FROM missing)
WHERE time IS NOT NULL
GROUP BY 1
