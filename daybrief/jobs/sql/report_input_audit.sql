SELECT DATE '2024-01-31' AS run_date,
       date,
       service,
       count(*) AS row_count,
       count(*) - count(user_id) AS without_user,
       if(service = 'feed', count(*) - count(post_id), NULL) AS without_post,
       if(service = 'feed', count(*) - count(action), NULL) AS without_action,
       if(service = 'feed', count(*) FILTER (action NOT IN ('view', 'like')), NULL) AS other_action
FROM {{operators.activity}}
WHERE date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30'
GROUP BY date, service
