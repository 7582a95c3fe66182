SELECT *
FROM (VALUES (1, 'users', 'DAU'), (2, 'views', 'Views'), (3, 'likes', 'Likes'), (4, 'ctr', 'CTR'))
    AS lines (line, metric, label)
