SELECT date, metric, value, change_week FROM {{plans.feed_changes}}
