-- crossover_backtest: DuckDB statement of the query's result over the input tables.
WITH keyed AS (
    SELECT Symbol, Date, min(Close) AS Close
    FROM (SELECT DISTINCT * FROM daily_bars WHERE Date IS NOT NULL)
    GROUP BY Symbol, Date
    HAVING count(*) = 1
),
numbered AS (
    SELECT Symbol, Date, Close,
           row_number() OVER w AS n,
           lead(Close) OVER w AS next_close,
           3 * sum(CAST(Close AS DECIMAL(18, 4))) OVER (w ROWS 6 PRECEDING)
               > sum(CAST(Close AS DECIMAL(18, 4))) OVER (w ROWS 20 PRECEDING) AS above
    FROM keyed
    WHERE Close > 0 AND isfinite(Close)
    WINDOW w AS (PARTITION BY Symbol ORDER BY Date)
),
signals AS (
    SELECT *, n >= 21 AND above AND next_close IS NOT NULL AS held FROM numbered
),
starts AS (
    SELECT *, held AND NOT lag(held, 1, false) OVER (PARTITION BY Symbol ORDER BY Date) AS starts FROM signals
)
SELECT Symbol,
       count(*) FILTER (WHERE held) AS held_bars,
       count(*) FILTER (WHERE starts) AS trades,
       coalesce(product(next_close / Close) FILTER (WHERE held), 1.0) AS Signal_Growth,
       arg_max(Close, Date) / max(Close) FILTER (WHERE n = 21) AS Hold_Growth
FROM starts
GROUP BY Symbol
HAVING count(*) >= 22
