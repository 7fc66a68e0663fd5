-- symbols_without_silver: DuckDB statement of the query's result over the input tables.
WITH listed AS (
    SELECT DISTINCT split_part(trim(ticker), '.', 1) AS symbol FROM universe
    WHERE added_on <= DATE '2026-12-31' AND (removed_on IS NULL OR removed_on > DATE '2026-12-31')
),
stored AS (SELECT DISTINCT Symbol AS symbol FROM daily_bars)
SELECT symbol, 'listed_only' AS side FROM listed WHERE symbol NOT IN (SELECT symbol FROM stored WHERE symbol IS NOT NULL)
UNION ALL
SELECT symbol, 'silver_only' AS side FROM stored WHERE symbol NOT IN (SELECT symbol FROM listed)
