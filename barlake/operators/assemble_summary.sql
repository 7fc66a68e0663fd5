-- assemble_summary: DuckDB statement of the query's result over the input tables.
WITH keyed AS (
    -- One row per (Symbol, Date): identical rows once, keys whose rows
    -- still differ dropped, NULL dates dropped.
    SELECT Symbol, Date, min(Open) AS Open, min(High) AS High, min(Low) AS Low,
           min(Close) AS Close, min(Volume) AS Volume
    FROM (SELECT DISTINCT * FROM daily_bars WHERE Date IS NOT NULL)
    GROUP BY Symbol, Date
    HAVING count(*) = 1
),
latest AS (SELECT Symbol, max(Date) AS L FROM keyed GROUP BY Symbol),
cut AS (
    SELECT Symbol, L,
           CAST(L - INTERVAL 7 DAY AS DATE) AS c1w,
           CAST(L - INTERVAL 1 MONTH AS DATE) AS c1m,
           CAST(L - INTERVAL 3 MONTH AS DATE) AS c3m,
           CAST(L - INTERVAL 6 MONTH AS DATE) AS c6m,
           CAST(L - INTERVAL 12 MONTH AS DATE) AS c1y,
           CAST(L - INTERVAL 60 MONTH AS DATE) AS c5y
    FROM latest
),
numbered AS (
    SELECT Symbol, Date, Open, High, Low, Close, Volume,
           row_number() OVER (PARTITION BY Symbol ORDER BY Date) AS i,
           count(*) OVER (PARTITION BY Symbol) AS n,
           lag(Close) OVER (PARTITION BY Symbol ORDER BY Date) AS prev
    FROM keyed
),
last_bar AS (
    SELECT Symbol, Date AS Latest_Date, High AS Latest_High, Low AS Latest_Low, Open AS Latest_Open,
           Close AS Latest_Close, Volume AS Latest_Volume,
           CASE WHEN prev <> 0 THEN (Close - prev) / prev END AS return_1d
    FROM numbered WHERE i = n
),
anchors AS (
    SELECT b.Symbol,
           arg_max(b.Close, b.Date) FILTER (WHERE b.Date <= c.c1w) AS p1w,
           arg_max(b.Close, b.Date) FILTER (WHERE b.Date <= c.c1m) AS p1m,
           arg_max(b.Close, b.Date) FILTER (WHERE b.Date <= c.c3m) AS p3m,
           arg_max(b.Close, b.Date) FILTER (WHERE b.Date <= c.c6m) AS p6m,
           arg_max(b.Close, b.Date) FILTER (WHERE b.Date <= c.c1y) AS p1y,
           arg_max(b.Close, b.Date) FILTER (WHERE b.Date <= c.c5y) AS p5y
    FROM keyed b JOIN cut c ON b.Symbol = c.Symbol
    GROUP BY b.Symbol
),
year_range AS (
    SELECT b.Symbol, max(b.Close) AS High_52W, min(b.Close) AS Low_52W
    FROM keyed b JOIN cut c ON b.Symbol = c.Symbol
    WHERE b.Date >= c.c1y
    GROUP BY b.Symbol
),
vol AS (
    SELECT Symbol,
           stddev_samp(CASE WHEN prev <> 0 AND Close / prev > 0 THEN ln(Close / prev) END) * sqrt(252) AS Volatility
    FROM numbered WHERE i > n - 30
    GROUP BY Symbol
)
SELECT l.Symbol, l.Latest_Date, l.Latest_High, l.Latest_Low, l.Latest_Open, l.Latest_Close, l.Latest_Volume,
       l.return_1d,
       CASE WHEN a.p1w <> 0 THEN (l.Latest_Close - a.p1w) / a.p1w END AS return_1w,
       CASE WHEN a.p1m <> 0 THEN (l.Latest_Close - a.p1m) / a.p1m END AS return_1m,
       CASE WHEN a.p3m <> 0 THEN (l.Latest_Close - a.p3m) / a.p3m END AS return_3m,
       CASE WHEN a.p6m <> 0 THEN (l.Latest_Close - a.p6m) / a.p6m END AS return_6m,
       CASE WHEN a.p1y <> 0 THEN (l.Latest_Close - a.p1y) / a.p1y END AS return_1y,
       CASE WHEN a.p5y <> 0 THEN (l.Latest_Close - a.p5y) / a.p5y END AS return_5y,
       r.High_52W, r.Low_52W, v.Volatility
FROM last_bar l
LEFT JOIN anchors a ON l.Symbol = a.Symbol
LEFT JOIN year_range r ON l.Symbol = r.Symbol
LEFT JOIN vol v ON l.Symbol = v.Symbol
