-- price_history_for_requests: DuckDB statement of the query's result over the input tables.
WITH keyed AS (
    -- One row per (Symbol, Date): identical rows once, keys whose rows
    -- still differ dropped, NULL dates dropped.
    SELECT Symbol, Date, min(Open) AS Open, min(High) AS High, min(Low) AS Low,
           min(Close) AS Close, min(Volume) AS Volume
    FROM (SELECT DISTINCT * FROM daily_bars WHERE Date IS NOT NULL)
    GROUP BY Symbol, Date
    HAVING count(*) = 1
),
ma AS (SELECT Symbol, Date, Close, avg(Close) OVER (PARTITION BY Symbol ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS Moving_Average_7, avg(Close) OVER (PARTITION BY Symbol ORDER BY Date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS Moving_Average_21 FROM keyed),
requests AS (SELECT DISTINCT * FROM chart_requests),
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
SELECT p.request_id, m.Symbol, m.Date, m.Close, m.Moving_Average_7, m.Moving_Average_21
FROM periods p JOIN ma m ON p.Symbol = m.Symbol AND m.Date >= p.start_date
