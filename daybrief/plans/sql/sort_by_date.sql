SELECT * FROM {{plans.active_users}} ORDER BY date
