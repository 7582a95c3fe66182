SELECT date,
       count(*) FILTER (in_feed AND NOT in_messenger) AS feed_only,
       count(*) FILTER (in_messenger AND NOT in_feed) AS message_only,
       count(*) FILTER (in_feed AND in_messenger) AS both_services,
       count(*) AS users
FROM (SELECT date, bool_or(service = 'feed') AS in_feed, bool_or(service = 'message') AS in_messenger
      FROM {{operators.identified}}
      GROUP BY date, user_id)
GROUP BY date
