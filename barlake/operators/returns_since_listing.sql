-- returns_since_listing: DuckDB statement of the query's result over the input tables.
WITH keyed AS (
    SELECT Symbol, Date, min(Close) AS Close
    FROM (SELECT DISTINCT * FROM daily_bars WHERE Date IS NOT NULL)
    GROUP BY Symbol, Date
    HAVING count(*) = 1
),
ends AS (
    SELECT Symbol, min(Date) AS F, max(Date) AS L, arg_min(Close, Date) AS c1, arg_max(Close, Date) AS cn
    FROM keyed GROUP BY Symbol
),
horizons AS (
    SELECT * FROM (VALUES (1, '1w', INTERVAL 7 DAY), (2, '1m', INTERVAL 1 MONTH), (3, '3m', INTERVAL 3 MONTH),
                          (4, '6m', INTERVAL 6 MONTH), (5, '1y', INTERVAL 12 MONTH), (6, '5y', INTERVAL 60 MONTH)) h(i, label, back)
)
SELECT Symbol, F AS First_Date, L AS Latest_Date, list(label ORDER BY i) AS short_horizons,
       CASE WHEN c1 <> 0 THEN (cn - c1) / c1 END AS Return_Since_First
FROM ends, horizons
WHERE F > CAST(L - back AS DATE)
GROUP BY ALL
