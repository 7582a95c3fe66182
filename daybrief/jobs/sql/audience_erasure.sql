WITH kept AS (
    SELECT *, min(date) OVER (PARTITION BY user_id) AS first_date
    FROM {{operators.identified}}
    ANTI JOIN {{analysis.burst_accounts}} USING (user_id)
    WHERE date BETWEEN DATE '2023-11-02' AND DATE '2024-01-30'
)
SELECT date,
       count(DISTINCT user_id) FILTER (service = 'feed') AS users_feed,
       count(DISTINCT user_id) FILTER (service = 'message') AS users_message,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (first_date = date) AS first_seen
FROM (SELECT DATE '2023-11-02' + day::INT AS date FROM range(90) AS days (day))
LEFT JOIN kept USING (date)
GROUP BY date
