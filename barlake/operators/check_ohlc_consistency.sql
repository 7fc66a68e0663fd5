-- check_ohlc_consistency: DuckDB statement of the query's result over the input tables.
SELECT 'high_ge_low' AS check, CAST(count(*) FILTER (WHERE NOT (High >= Low)) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'high_ge_open' AS check, CAST(count(*) FILTER (WHERE NOT (High >= Open)) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'high_ge_close' AS check, CAST(count(*) FILTER (WHERE NOT (High >= Close)) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'low_le_open' AS check, CAST(count(*) FILTER (WHERE NOT (Low <= Open)) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'low_le_close' AS check, CAST(count(*) FILTER (WHERE NOT (Low <= Close)) AS BIGINT) AS violations FROM daily_bars
