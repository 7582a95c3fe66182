SELECT date, views, likes FROM {{plans.feed_summary}}
