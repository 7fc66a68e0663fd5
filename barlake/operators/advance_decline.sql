-- advance_decline: DuckDB statement of the query's result over the input tables.
WITH returns AS (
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
)
SELECT Symbol, Date, CASE WHEN Previous_Close <> 0 THEN (Close - Previous_Close) / Previous_Close END AS Daily_Return FROM prev
)
SELECT Date,
       count(*) FILTER (WHERE Daily_Return > 0) AS advances,
       count(*) FILTER (WHERE Daily_Return < 0) AS declines,
       count(*) FILTER (WHERE Daily_Return = 0) AS unchanged
FROM returns WHERE Daily_Return IS NOT NULL GROUP BY Date
