WITH listed AS (SELECT user_id FROM {{analysis.burst_accounts}})
SELECT * EXCLUDE (load_number, date)
FROM {{jobs.activity_daily_load}}
WHERE user_id IN (FROM listed) OR receiver_id IN (FROM listed)
