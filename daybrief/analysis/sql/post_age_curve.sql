WITH by_age AS (
    SELECT coalesce(topic, 'unknown') AS topic,
           ((epoch_us(time) - epoch_us(published_at)) // 86400000000)::INT AS age_days,
           count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes
    FROM feed_actions
    JOIN feed_posts USING (post_id)
    WHERE user_id IS NOT NULL AND action IN ('view', 'like') AND published_at <= time
    GROUP BY 1, 2
)
SELECT *,
       (100 * likes) / nullif(views, 0) AS ctr,
       sum(views) OVER (PARTITION BY topic ORDER BY age_days)
           / nullif(sum(views) OVER (PARTITION BY topic), 0) AS cumulative_view_share
FROM by_age
