-- latest_date: DuckDB statement of the query's result over the input tables.
SELECT Symbol, max(Date) AS Latest_Date FROM daily_bars WHERE Date IS NOT NULL GROUP BY Symbol
