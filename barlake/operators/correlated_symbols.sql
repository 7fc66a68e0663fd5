-- correlated_symbols: DuckDB statement of the query's result over the input tables.
WITH keyed AS (
    SELECT Symbol, Date, min(Close) AS Close
    FROM (SELECT DISTINCT * FROM daily_bars WHERE Date IS NOT NULL)
    GROUP BY Symbol, Date
    HAVING count(*) = 1
),
changes AS (
    SELECT Symbol, Date, (Close - previous) / nullif(previous, 0) AS r
    FROM (SELECT *, lag(Close) OVER (PARTITION BY Symbol ORDER BY Date) AS previous FROM keyed)
),
year AS (
    SELECT * FROM changes
    WHERE isfinite(r) AND Date > DATE '2026-12-30' - INTERVAL 12 MONTH AND Date <= DATE '2026-12-30'
),
pairs AS (
    SELECT a.Symbol, b.Symbol AS Peer, round(corr(a.r, b.r), 6) + 0.0 AS Correlation, count(*) AS Days
    FROM year a JOIN year b ON a.Date = b.Date AND a.Symbol <> b.Symbol
    GROUP BY a.Symbol, b.Symbol
    HAVING count(*) >= 20 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Symbol ORDER BY Correlation DESC, Peer) AS rank FROM pairs
)
SELECT Symbol, CAST(rank AS INTEGER) AS rank, Peer, Correlation, Days
FROM ranked
WHERE rank <= 5
