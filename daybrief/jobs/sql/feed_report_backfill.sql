SELECT date + 1 AS run_date,
       date,
       text,
       (SELECT count(*) = 3 FROM {{plans.feed_summary}} AS days
        WHERE texts.date - days.date IN (0, 1, 7)) AS complete
FROM {{plans.feed_texts}} AS texts
