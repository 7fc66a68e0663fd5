-- check_positive_prices: DuckDB statement of the query's result over the input tables.
SELECT 'positive_Open' AS check, CAST(count(*) FILTER (WHERE (Open <= 0 OR isnan(Open))) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'positive_High' AS check, CAST(count(*) FILTER (WHERE (High <= 0 OR isnan(High))) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'positive_Low' AS check, CAST(count(*) FILTER (WHERE (Low <= 0 OR isnan(Low))) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'positive_Close' AS check, CAST(count(*) FILTER (WHERE (Close <= 0 OR isnan(Close))) AS BIGINT) AS violations FROM daily_bars
