SELECT active_days,
       count(*) AS users,
       sum(count(*)) OVER (ORDER BY active_days DESC)::BIGINT AS users_at_least
FROM (SELECT count(*) AS active_days
      FROM {{operators.active_days}}
      WHERE date BETWEEN DATE '2023-11-02' AND DATE '2024-01-30'
      GROUP BY user_id)
GROUP BY active_days
