SELECT day::DATE AS run_date
FROM generate_series(DATE '2023-10-10', DATE '2024-02-01', INTERVAL 1 DAY) AS days (day)
