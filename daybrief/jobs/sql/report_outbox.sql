SELECT * FROM {{jobs.feed_report_job}}
UNION ALL
SELECT * FROM {{jobs.app_report_job}}
