WITH ranked AS (
    SELECT date,
           count(*) AS n,
           row_number() OVER (PARTITION BY date ORDER BY count(*)) AS place,
           count(*) OVER (PARTITION BY date) AS people
    FROM {{operators.identified}}
    WHERE service = 'message' OR action IN ('view', 'like')
    GROUP BY date, user_id
)
SELECT date,
       count(*) AS users,
       sum(n)::BIGINT AS events,
       max(n) FILTER (place = ceil(50 * people / 100)) AS p50,
       max(n) FILTER (place = ceil(90 * people / 100)) AS p90,
       max(n) FILTER (place = ceil(99 * people / 100)) AS p99,
       max(n) AS max_events,
       sum(n) FILTER (place > people - ceil(people / 100)) / sum(n) AS top_share
FROM ranked
GROUP BY date
