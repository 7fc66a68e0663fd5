-- missing_snapshots: DuckDB statement of the query's result over the input tables.
WITH listed AS (
    SELECT DISTINCT split_part(trim(ticker), '.', 1) AS symbol FROM universe
    WHERE added_on <= DATE '2026-12-31' AND (removed_on IS NULL OR removed_on > DATE '2026-12-31')
)
SELECT l.symbol, (SELECT max(s.run_date) FROM bar_snapshots s WHERE s.symbol = l.symbol AND s.run_date < DATE '2026-12-31') AS last_run_date
FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM bar_snapshots s WHERE s.symbol = l.symbol AND s.run_date = DATE '2026-12-31')
