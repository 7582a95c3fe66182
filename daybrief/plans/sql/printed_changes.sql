SELECT date,
       metric,
       coalesce(printf('%+.2f%%', change_day * 100), 'n/a') AS change_day,
       coalesce(printf('%+.2f%%', change_week * 100), 'n/a') AS change_week
FROM {{plans.feed_changes}}
