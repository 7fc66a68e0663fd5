-- format_bar_date: DuckDB statement of the query's result over the input tables.
SELECT f.ticker, f.bar_time,
       CAST(timezone('UTC', f.bar_time) + to_minutes(e.utc_offset_minutes) AS DATE) AS bar_date,
       strftime(CAST(timezone('UTC', f.bar_time) + to_minutes(e.utc_offset_minutes) AS DATE), '%Y-%m-%d') AS bar_date_text
FROM fetched_bars f JOIN exchanges e ON split_part(f.ticker, '.', -1) = e.suffix
