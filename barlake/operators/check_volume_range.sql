-- check_volume_range: DuckDB statement of the query's result over the input tables.
SELECT 'volume_non_negative' AS check, CAST(count(*) FILTER (WHERE Volume < 0) AS BIGINT) AS violations FROM daily_bars
