SELECT last_day(month) AS month_end
FROM generate_series(DATE '2022-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS months (month)
