SELECT file_name, status, count(*) AS line_count, min(time) AS first_time, max(time) AS last_time
FROM {{jobs.feed_export_ingest}}
JOIN feed_export USING (line_id)
GROUP BY file_name, status
