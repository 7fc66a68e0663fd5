-- weekly_monthly_bars: DuckDB statement of the query's result over the input tables.
WITH keyed AS (
    SELECT Symbol, Date, min(Open) AS Open, min(High) AS High, min(Low) AS Low,
           min(Close) AS Close, min(Volume) AS Volume
    FROM (SELECT DISTINCT * FROM daily_bars WHERE Date IS NOT NULL)
    GROUP BY Symbol, Date
    HAVING count(*) = 1
),
placed AS (
    SELECT 'week' AS span, CAST(date_trunc('week', Date) AS DATE) AS Start, * FROM keyed
    UNION ALL
    SELECT 'month', CAST(date_trunc('month', Date) AS DATE), * FROM keyed
)
SELECT Symbol, span, Start,
       arg_min(Open, Date) AS Open,
       coalesce(max(High) FILTER (WHERE NOT isnan(High)), max(High)) AS High,
       coalesce(min(Low) FILTER (WHERE NOT isnan(Low)), min(Low)) AS Low,
       arg_max(Close, Date) AS Close,
       CAST(sum(Volume) FILTER (WHERE Volume >= 0) AS BIGINT) AS Volume,
       count(*) AS bars
FROM placed
GROUP BY Symbol, span, Start
