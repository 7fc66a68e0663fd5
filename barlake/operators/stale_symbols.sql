-- stale_symbols: DuckDB statement of the query's result over the input tables.
WITH latest AS (SELECT Symbol, max(Date) AS Latest_Date FROM daily_bars WHERE Date IS NOT NULL GROUP BY Symbol)
SELECT Symbol, Latest_Date, CAST(DATE '2026-12-31' - Latest_Date AS INTEGER) AS days_behind
FROM latest WHERE Latest_Date < DATE '2026-12-24'
