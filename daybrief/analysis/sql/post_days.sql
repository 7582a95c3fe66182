SELECT post_id,
       date,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes,
       count(DISTINCT user_id) FILTER (action = 'view') AS viewers
FROM {{operators.identified}}
WHERE action IN ('view', 'like')
GROUP BY post_id, date
