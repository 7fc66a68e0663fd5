-- price_history: DuckDB statement of the query's result over the input tables.
WITH ma AS (
WITH keyed AS (
    -- One row per (Symbol, Date): identical rows once, keys whose rows
    -- still differ dropped, NULL dates dropped.
    SELECT Symbol, Date, min(Open) AS Open, min(High) AS High, min(Low) AS Low,
           min(Close) AS Close, min(Volume) AS Volume
    FROM (SELECT DISTINCT * FROM daily_bars WHERE Date IS NOT NULL)
    GROUP BY Symbol, Date
    HAVING count(*) = 1
)
SELECT Symbol, Date, Close, avg(Close) OVER (PARTITION BY Symbol ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS Moving_Average_7,
       avg(Close) OVER (PARTITION BY Symbol ORDER BY Date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS Moving_Average_21
FROM keyed
)
SELECT Date, Close, Moving_Average_7, Moving_Average_21 FROM ma WHERE Symbol = (SELECT min(Symbol) FROM daily_bars) AND Date >= DATE '2026-11-30'
