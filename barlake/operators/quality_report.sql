-- quality_report: DuckDB statement of the query's result over the input tables.
WITH counts AS (
SELECT 'unique_date_symbol' AS check, CAST(count(*) AS BIGINT) AS violations FROM (SELECT Symbol, Date FROM daily_bars GROUP BY Symbol, Date HAVING count(*) > 1)
UNION ALL
SELECT 'high_ge_low' AS check, CAST(count(*) FILTER (WHERE NOT (High >= Low)) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'high_ge_open' AS check, CAST(count(*) FILTER (WHERE NOT (High >= Open)) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'high_ge_close' AS check, CAST(count(*) FILTER (WHERE NOT (High >= Close)) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'low_le_open' AS check, CAST(count(*) FILTER (WHERE NOT (Low <= Open)) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'low_le_close' AS check, CAST(count(*) FILTER (WHERE NOT (Low <= Close)) AS BIGINT) AS violations FROM daily_bars
UNION ALL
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
UNION ALL
SELECT 'positive_Open' AS check, CAST(count(*) FILTER (WHERE (Open <= 0 OR isnan(Open))) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'positive_High' AS check, CAST(count(*) FILTER (WHERE (High <= 0 OR isnan(High))) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'positive_Low' AS check, CAST(count(*) FILTER (WHERE (Low <= 0 OR isnan(Low))) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'positive_Close' AS check, CAST(count(*) FILTER (WHERE (Close <= 0 OR isnan(Close))) AS BIGINT) AS violations FROM daily_bars
UNION ALL
SELECT 'volume_non_negative' AS check, CAST(count(*) FILTER (WHERE Volume < 0) AS BIGINT) AS violations FROM daily_bars
)
SELECT "check", violations, violations = 0 AS passed FROM counts
