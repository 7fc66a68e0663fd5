-- momentum_portfolio: DuckDB statement of the query's result over the input tables.
WITH keyed AS (
    SELECT Symbol, Date, min(Close) AS Close
    FROM (SELECT DISTINCT * FROM daily_bars WHERE Date IS NOT NULL)
    GROUP BY Symbol, Date
    HAVING count(*) = 1
),
usable AS (
    SELECT * FROM keyed WHERE Close > 0 AND isfinite(Close)
),
months AS (
    SELECT Symbol, date_trunc('month', Date)::DATE AS m, arg_max(Close, Date) AS p FROM usable GROUP BY ALL
),
candidates AS (
    SELECT a.Symbol, a.m, b.p / c.p AS rise, coalesce(d.p / a.p - 1, 0) AS change
    FROM months a
    JOIN months b ON b.Symbol = a.Symbol AND b.m = a.m - INTERVAL 1 MONTH
    JOIN months c ON c.Symbol = a.Symbol AND c.m = a.m - INTERVAL 12 MONTH
    LEFT JOIN months d ON d.Symbol = a.Symbol AND d.m = a.m + INTERVAL 1 MONTH
    WHERE a.m < (SELECT max(m) FROM months)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY m ORDER BY rise DESC, Symbol) <= ceil(count(*) OVER (PARTITION BY m) / 10) AS held
    FROM candidates
),
by_month AS (
    SELECT (m + INTERVAL 1 MONTH)::DATE AS month, count(*) AS candidates, count(*) FILTER (WHERE held) AS held,
           avg(change) FILTER (WHERE held) AS Portfolio_Return, avg(change) AS Market_Return
    FROM ranked
    GROUP BY m
)
SELECT *,
       product(1 + Portfolio_Return) OVER (ORDER BY month) AS Portfolio_Growth,
       product(1 + Market_Return) OVER (ORDER BY month) AS Market_Growth
FROM by_month
