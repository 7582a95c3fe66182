SELECT date::VARCHAR AS date,
       views::VARCHAR AS views,
       likes::VARCHAR AS likes,
       coalesce(printf('%.2f%%', ctr), 'n/a') AS ctr
FROM {{plans.feed_summary}}
