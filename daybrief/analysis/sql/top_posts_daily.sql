SELECT date,
       (row_number() OVER (PARTITION BY date ORDER BY views DESC, post_id))::INT AS place,
       post_id,
       views,
       likes,
       viewers,
       (100 * likes) / views AS ctr,
       topic,
       title
FROM {{analysis.post_days}}
LEFT JOIN feed_posts USING (post_id)
WHERE post_id IS NOT NULL AND views > 0
QUALIFY place <= 10
