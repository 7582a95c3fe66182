SELECT session_start::DATE AS date,
       count(*) AS sessions,
       count(DISTINCT user_id) AS users,
       sessions / users AS sessions_per_user,
       list(length ORDER BY length)[ceil(50 * sessions / 100)::BIGINT] AS p50_seconds,
       list(length ORDER BY length)[ceil(90 * sessions / 100)::BIGINT] AS p90_seconds
FROM (SELECT *, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS length
      FROM {{analysis.user_sessions}})
GROUP BY 1
