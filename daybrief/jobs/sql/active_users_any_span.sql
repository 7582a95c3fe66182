WITH days AS (
    SELECT day::DATE AS day
    FROM generate_series(DATE '2023-11-02', DATE '2024-01-30', INTERVAL 1 DAY) AS days (day)
), spans AS (
    SELECT a.day AS first_date, b.day AS last_date FROM days a JOIN days b ON a.day <= b.day
), user_days AS (
    SELECT user_id, date, bool_or(service = 'feed') AS in_feed,
           bool_or(service = 'message') AS in_messages
    FROM {{operators.identified}}
    GROUP BY user_id, date
), span_users AS (
    SELECT first_date, last_date, user_id, bool_or(in_feed) AS in_feed,
           bool_or(in_messages) AS in_messages, count(*) AS days
    FROM spans
    JOIN user_days ON date BETWEEN first_date AND last_date
    GROUP BY first_date, last_date, user_id
)
SELECT first_date,
       last_date,
       count(*) FILTER (in_feed) AS users_feed,
       count(*) FILTER (in_messages) AS users_message,
       count(user_id) AS users,
       count(*) FILTER (days = last_date - first_date + 1) AS every_day_users
FROM spans
LEFT JOIN span_users USING (first_date, last_date)
GROUP BY first_date, last_date
