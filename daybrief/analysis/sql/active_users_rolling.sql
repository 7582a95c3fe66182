WITH active AS {{operators.active_days}}
SELECT days.date,
       count(DISTINCT user_id) FILTER (active.date = days.date) AS dau,
       count(DISTINCT user_id) FILTER (active.date > days.date - 7) AS wau,
       count(DISTINCT user_id) AS mau,
       dau / mau AS stickiness
FROM (SELECT DISTINCT date FROM active) AS days
JOIN active ON active.date BETWEEN days.date - 29 AND days.date
GROUP BY days.date
