-- check_not_null: DuckDB statement of the query's result over the input tables.
SELECT 'not_null_Date' AS check, CAST(count(*) FILTER (WHERE Date IS NULL) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'not_null_Open' AS check, CAST(count(*) FILTER (WHERE Open IS NULL) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'not_null_High' AS check, CAST(count(*) FILTER (WHERE High IS NULL) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'not_null_Low' AS check, CAST(count(*) FILTER (WHERE Low IS NULL) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'not_null_Close' AS check, CAST(count(*) FILTER (WHERE Close IS NULL) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'not_null_Volume' AS check, CAST(count(*) FILTER (WHERE Volume IS NULL) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'not_null_Symbol' AS check, CAST(count(*) FILTER (WHERE Symbol IS NULL) AS BIGINT) AS violations FROM daily_bars
