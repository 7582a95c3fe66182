WITH topics AS (
    SELECT date, coalesce(topic, 'unknown') AS topic, sum(views) AS v, sum(likes) AS l
    FROM {{analysis.post_days}}
    LEFT JOIN feed_posts USING (post_id)
    GROUP BY 1, 2
), totals AS (
    SELECT date, sum(v) AS total FROM topics GROUP BY date HAVING total > 0
), effects AS (
    SELECT date,
           topic,
           100 * (coalesce(l, 0) / total - coalesce(l0, 0) / total0) AS whole,
           if(v0 > 0, 100 * (coalesce(v, 0) / total - v0 / total0) * l0 / v0, 0) AS mix
    FROM topics
    FULL JOIN (SELECT date + 7 AS date, topic, v AS v0, l AS l0 FROM topics) USING (date, topic)
    JOIN totals USING (date)
    JOIN (SELECT date + 7 AS date, total AS total0 FROM totals) USING (date)
)
SELECT date,
       topic,
       if(abs(whole) < 1e-9, 0, whole) AS contribution,
       if(abs(mix) < 1e-9, 0, mix) AS mix_effect,
       if(abs(whole - mix) < 1e-9, 0, whole - mix) AS rate_effect
FROM effects
