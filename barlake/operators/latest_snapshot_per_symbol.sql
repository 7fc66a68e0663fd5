-- latest_snapshot_per_symbol: DuckDB statement of the query's result over the input tables.
WITH sizes AS (
    SELECT symbol, run_date, count(*) AS elements FROM bar_snapshots WHERE run_date <= DATE '2026-12-31' GROUP BY symbol, run_date
)
SELECT symbol, max(run_date) AS run_date, arg_max(elements, run_date) AS elements, count(*) AS snapshots
FROM sizes GROUP BY symbol
