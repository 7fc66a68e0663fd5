-- publish_snapshot: DuckDB statement of the query's result over the input tables.
SELECT run_date, symbol, pos, payload FROM bar_snapshots WHERE run_date = DATE '2026-12-31'
