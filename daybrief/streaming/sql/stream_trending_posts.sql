WITH counted AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, time) - to_minutes(back) AS window_start,
           post_id,
           count(DISTINCT user_id) AS viewers
    FROM {{streaming.timely}}, range(0, 60, 15) AS offsets (back)
    WHERE action = 'view' AND user_id IS NOT NULL AND post_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY viewers DESC, post_id))::INT AS place,
       post_id,
       viewers
FROM counted
QUALIFY place <= 5
