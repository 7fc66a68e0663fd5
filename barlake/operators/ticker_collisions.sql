-- ticker_collisions: DuckDB statement of the query's result over the input tables.
WITH t AS (SELECT DISTINCT trim(ticker) AS ticker FROM universe)
SELECT split_part(ticker, '.', 1) AS symbol, list_sort(list(ticker)) AS tickers
FROM t GROUP BY 1 HAVING count(*) > 1
