-- Calendar from 2023-01-01 to 2026-12-31; the current day is the last scheduled run's date.
WITH ctx AS (SELECT CAST(started_at AS DATE) AS today FROM load_runs ORDER BY run_id DESC LIMIT 1),
days AS (SELECT CAST(d AS DATE) AS date_key FROM generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d))
SELECT date_key,
    CAST(year(date_key) AS INTEGER) AS calendar_year,
    CAST(quarter(date_key) AS INTEGER) AS calendar_quarter,
    CAST(month(date_key) AS INTEGER) AS calendar_month,
    strftime(date_key, '%b') AS month_name,
    CAST(weekofyear(date_key) AS INTEGER) AS week_of_year,
    CAST(day(date_key) AS INTEGER) AS day_of_month,
    CAST(isodow(date_key) AS INTEGER) AS day_of_week_iso,
    strftime(date_key, '%a') AS day_name,
    isodow(date_key) >= 6 AS is_weekend,
    CAST(date_trunc('month', date_key) AS DATE) AS first_day_of_month,
    last_day(date_key) AS last_day_of_month,
    date_key = ctx.today AS is_current_day
FROM days CROSS JOIN ctx
