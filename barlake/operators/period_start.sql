-- period_start: DuckDB statement of the query's result over the input tables.
WITH requests AS (SELECT DISTINCT * FROM chart_requests),
typed AS (
    SELECT request_id, requested_at, period,
           NULLIF(upper(split_part(trim(symbol, ' '), '.', 1)), '') AS Symbol,
           CAST(timezone('UTC', requested_at) AS DATE) AS day
    FROM requests
),
periods AS (
    SELECT request_id, Symbol, day, label,
           CASE label
               WHEN '1w' THEN CAST(day - INTERVAL 7 DAY AS DATE)
               WHEN '1m' THEN CAST(day - INTERVAL 1 MONTH AS DATE)
               WHEN '3m' THEN CAST(day - INTERVAL 3 MONTH AS DATE)
               WHEN '6m' THEN CAST(day - INTERVAL 6 MONTH AS DATE)
               WHEN '1y' THEN CAST(day - INTERVAL 12 MONTH AS DATE)
               WHEN '5y' THEN CAST(day - INTERVAL 60 MONTH AS DATE)
               WHEN 'max' THEN DATE '2000-01-01'
           END AS start_date
    FROM (SELECT *, coalesce(NULLIF(lower(trim(period, ' ')), ''), '1m') AS label FROM typed)
)
SELECT request_id, label AS period, start_date, start_date IS NOT NULL AS valid FROM periods
