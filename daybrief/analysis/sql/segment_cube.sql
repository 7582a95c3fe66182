WITH latest AS (
    SELECT user_id, country, source
    FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY valid_from DESC, version_id DESC) = 1
), labelled AS (
    SELECT * REPLACE (coalesce(os, 'unknown') AS os,
                      coalesce(country, 'unknown') AS country,
                      coalesce(source, 'unknown') AS source)
    FROM {{operators.identified}}
    LEFT JOIN latest USING (user_id)
)
SELECT date,
       grouping(labelled.os, labelled.country, labelled.source)::INT AS level,
       coalesce(labelled.os, 'all') AS os,
       coalesce(labelled.country, 'all') AS country,
       coalesce(labelled.source, 'all') AS source,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (service = 'message') AS messages
FROM labelled
GROUP BY date, CUBE (labelled.os, labelled.country, labelled.source)
