SELECT date, views, likes, (100 * likes) / nullif(views, 0) AS ctr_app, ctr AS ctr_feed
FROM {{plans.feed_summary}}
