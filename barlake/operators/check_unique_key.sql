-- check_unique_key: DuckDB statement of the query's result over the input tables.
SELECT Symbol, Date, count(*) AS rows FROM daily_bars GROUP BY Symbol, Date HAVING count(*) > 1
