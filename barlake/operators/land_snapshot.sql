-- land_snapshot: DuckDB statement of the query's result over the input tables.
WITH day AS (
    SELECT *, split_part(ticker, '.', 1) AS symbol, split_part(ticker, '.', -1) AS suffix
    FROM fetched_bars WHERE fetched_on = DATE '2026-12-31'
),
collisions AS (SELECT symbol FROM day GROUP BY symbol HAVING count(DISTINCT ticker) > 1)
SELECT DATE '2026-12-31' AS run_date, d.symbol,
       strftime(CAST(timezone('UTC', d.bar_time) + to_minutes(e.utc_offset_minutes) AS DATE), '%Y-%m-%d') AS Date,
       d.open AS Open, d.high AS High, d.low AS Low, d.close AS Close, d.volume AS Volume,
       d.dividends AS Dividends, d.stock_splits AS Stock_Splits
FROM day d JOIN exchanges e ON d.suffix = e.suffix
WHERE d.symbol NOT IN (SELECT symbol FROM collisions)
