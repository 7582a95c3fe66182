SELECT * FROM {{plans.feed_summary}} WHERE date = DATE '2024-01-30'
