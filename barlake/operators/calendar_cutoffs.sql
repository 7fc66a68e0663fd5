-- calendar_cutoffs: DuckDB statement of the query's result over the input tables.
WITH latest AS (SELECT Symbol, max(Date) AS L FROM daily_bars WHERE Date IS NOT NULL GROUP BY Symbol)
SELECT Symbol, L AS Latest_Date,
       CAST(L - INTERVAL 7 DAY AS DATE) AS cutoff_1w,
       CAST(L - INTERVAL 1 MONTH AS DATE) AS cutoff_1m,
       CAST(L - INTERVAL 3 MONTH AS DATE) AS cutoff_3m,
       CAST(L - INTERVAL 6 MONTH AS DATE) AS cutoff_6m,
       CAST(L - INTERVAL 12 MONTH AS DATE) AS cutoff_1y,
       CAST(L - INTERVAL 60 MONTH AS DATE) AS cutoff_5y
FROM latest
