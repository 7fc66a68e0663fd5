-- max_drawdown_52w: DuckDB statement of the query's result over the input tables.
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
year AS (
    SELECT k.Symbol, k.Date, k.Close FROM keyed k JOIN latest l ON k.Symbol = l.Symbol
    WHERE k.Date >= CAST(l.L - INTERVAL 12 MONTH AS DATE)
),
peaks AS (
    SELECT Symbol, Close,
           max(Close) OVER (PARTITION BY Symbol ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM year
)
SELECT Symbol, min(CASE WHEN peak <> 0 THEN Close / peak END - 1.0) AS Max_Drawdown_52W
FROM peaks GROUP BY Symbol
