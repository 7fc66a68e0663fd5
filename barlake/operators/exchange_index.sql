-- exchange_index: DuckDB statement of the query's result over the input tables.
WITH keyed AS (
    SELECT Symbol, Date, min(Close) AS Close
    FROM (SELECT DISTINCT * FROM daily_bars WHERE Date IS NOT NULL)
    GROUP BY Symbol, Date
    HAVING count(*) = 1
),
usable AS (
    SELECT * FROM keyed WHERE Close > 0 AND isfinite(Close)
),
listed AS (
    SELECT split_part(trim(ticker, ' '), '.', 1) AS Symbol, min(suffix) AS suffix
    FROM universe
    GROUP BY 1
    HAVING count(DISTINCT suffix) = 1
),
changes AS (
    SELECT Symbol, Date, Close / lag(Close) OVER (PARTITION BY Symbol ORDER BY Date) - 1 AS change FROM usable
),
days AS (
    SELECT suffix, Date, count(*) AS symbols, avg(change) AS Index_Return
    FROM changes JOIN listed USING (Symbol)
    WHERE change IS NOT NULL
    GROUP BY suffix, Date
)
SELECT suffix, Date, symbols, Index_Return,
       100 * product(1 + Index_Return) OVER (PARTITION BY suffix ORDER BY Date) AS Index_Level
FROM days
