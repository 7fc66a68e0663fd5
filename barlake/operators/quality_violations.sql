-- quality_violations: DuckDB statement of the query's result over the input tables.
WITH keys AS (SELECT Symbol, Date, count(*) AS n FROM daily_bars GROUP BY Symbol, Date),
flagged AS (
    SELECT b.Date, b.Open, b.High, b.Low, b.Close, b.Volume, b.Symbol,
           list_filter([CASE WHEN coalesce(k.n > 1, false) THEN 'unique_date_symbol' END,
               CASE WHEN coalesce(NOT (b.High >= b.Low), false) THEN 'high_ge_low' END,
               CASE WHEN coalesce(NOT (b.High >= b.Open), false) THEN 'high_ge_open' END,
               CASE WHEN coalesce(NOT (b.High >= b.Close), false) THEN 'high_ge_close' END,
               CASE WHEN coalesce(NOT (b.Low <= b.Open), false) THEN 'low_le_open' END,
               CASE WHEN coalesce(NOT (b.Low <= b.Close), false) THEN 'low_le_close' END,
               CASE WHEN coalesce(b.Date IS NULL, false) THEN 'not_null_Date' END,
               CASE WHEN coalesce(b.Open IS NULL, false) THEN 'not_null_Open' END,
               CASE WHEN coalesce(b.High IS NULL, false) THEN 'not_null_High' END,
               CASE WHEN coalesce(b.Low IS NULL, false) THEN 'not_null_Low' END,
               CASE WHEN coalesce(b.Close IS NULL, false) THEN 'not_null_Close' END,
               CASE WHEN coalesce(b.Volume IS NULL, false) THEN 'not_null_Volume' END,
               CASE WHEN coalesce(b.Symbol IS NULL, false) THEN 'not_null_Symbol' END,
               CASE WHEN coalesce((b.Open <= 0 OR isnan(b.Open)), false) THEN 'positive_Open' END,
               CASE WHEN coalesce((b.High <= 0 OR isnan(b.High)), false) THEN 'positive_High' END,
               CASE WHEN coalesce((b.Low <= 0 OR isnan(b.Low)), false) THEN 'positive_Low' END,
               CASE WHEN coalesce((b.Close <= 0 OR isnan(b.Close)), false) THEN 'positive_Close' END,
               CASE WHEN coalesce(b.Volume < 0, false) THEN 'volume_non_negative' END], lambda x: x IS NOT NULL) AS failed
    FROM daily_bars b
    JOIN keys k ON b.Symbol IS NOT DISTINCT FROM k.Symbol AND b.Date IS NOT DISTINCT FROM k.Date
)
SELECT * FROM flagged WHERE len(failed) > 0
