SELECT date,
       unnest(['users', 'views', 'likes', 'ctr']) AS metric,
       unnest([users, views, likes, ctr]::DOUBLE[]) AS value
FROM {{plans.feed_summary}}
