WITH actions AS (
    SELECT *,
           time::DATE AS date,
           lower(regexp_replace(action, '^[\s\pZ\p{Cf}]+|[\s\pZ\p{Cf}]+$', '', 'g')) AS plain,
           regexp_full_match(plain, '[vｖѵν][iｉіι][eｅе][wｗԝ]') AS is_view,
           regexp_full_match(plain, '[lｌ][iｉіι][kｋкκ][eｅе]') AS is_like
    FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
)
SELECT date,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes,
       count(DISTINCT (user_id, post_id, time, os)) FILTER (is_view) AS clean_views,
       count(DISTINCT (user_id, post_id, time, os)) FILTER (is_like) AS clean_likes,
       (likes / nullif(views, 0)) * 100 AS ctr,
       (clean_likes / nullif(clean_views, 0)) * 100 AS clean_ctr
FROM actions
GROUP BY date
