SELECT date, users_feed, posts FROM {{plans.feed_engagement}}
