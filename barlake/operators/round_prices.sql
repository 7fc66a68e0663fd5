-- round_prices: DuckDB statement of the query's result over the input tables.
-- NaN fails the decimal cast and is passed through unchanged.
SELECT ticker, bar_time, coalesce(CAST(round(TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE), open) AS open, coalesce(CAST(round(TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE), high) AS high, coalesce(CAST(round(TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE), low) AS low, coalesce(CAST(round(TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE), close) AS close FROM fetched_bars
