SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, 'Q' || quarter(d) AS quarter_name, CAST(year(d) AS INTEGER) AS year,
       CAST(isodow(d) AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, isodow(d) IN (6, 7) AS is_weekend, false AS is_holiday
FROM generate_series(DATE '2000-01-01', DATE '2015-01-01', INTERVAL 1 DAY) AS t(d)
