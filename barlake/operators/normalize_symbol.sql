-- normalize_symbol: DuckDB statement of the query's result over the input tables.
SELECT ticker, split_part(trim(ticker), '.', 1) AS symbol FROM universe
