SELECT date, users, views, likes, ctr FROM {{plans.feed_summary}}
