SELECT date,
       users AS users_feed,
       views,
       likes,
       (100 * likes) / nullif(views, 0) AS ctr,
       views + likes AS events,
       (SELECT count(DISTINCT post_id) FROM feed_actions WHERE time::DATE = summary.date) AS posts,
       likes / nullif(users, 0) AS lpu
FROM {{plans.feed_summary}} AS summary
