SELECT first_date AS date, count(*) AS new_users
FROM {{plans.agg_first_seen}}
WHERE is_new
GROUP BY first_date
