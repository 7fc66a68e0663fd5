-- publish_silver: DuckDB statement of the query's result over the input tables.
SELECT Date, Open, High, Low, Close, Volume, Symbol FROM daily_bars
