SELECT date, metric, value, change_day FROM {{plans.feed_changes}}
