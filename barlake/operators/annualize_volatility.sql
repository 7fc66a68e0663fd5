-- annualize_volatility: DuckDB statement of the query's result over the input tables.
WITH keyed AS (
    -- One row per (Symbol, Date): identical rows once, keys whose rows
    -- still differ dropped, NULL dates dropped.
    SELECT Symbol, Date, min(Open) AS Open, min(High) AS High, min(Low) AS Low,
           min(Close) AS Close, min(Volume) AS Volume
    FROM (SELECT DISTINCT * FROM daily_bars WHERE Date IS NOT NULL)
    GROUP BY Symbol, Date
    HAVING count(*) = 1
),
prev AS (
    SELECT Symbol, Date, Open, High, Low, Close, Volume,
           lag(Close) OVER (PARTITION BY Symbol ORDER BY Date) AS Previous_Close
    FROM keyed
),
logs AS (SELECT Symbol, Date, Previous_Close, CASE WHEN Previous_Close <> 0 AND Close / Previous_Close > 0 THEN ln(Close / Previous_Close) END AS Log_Return FROM prev),
dev AS (
    SELECT Symbol, Date, Previous_Close,
           stddev_samp(Log_Return) OVER (PARTITION BY Symbol ORDER BY Date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS d
    FROM logs
)
SELECT Symbol, Date, d * sqrt(252) AS Volatility FROM dev WHERE Previous_Close IS NOT NULL
