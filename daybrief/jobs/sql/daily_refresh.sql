SELECT * FROM {{jobs.report_outbox}}
