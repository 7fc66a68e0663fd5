-- asof_prices: DuckDB statement of the query's result over the input tables.
WITH keyed AS (
    -- One row per (Symbol, Date): identical rows once, keys whose rows
    -- still differ dropped, NULL dates dropped.
    SELECT Symbol, Date, min(Open) AS Open, min(High) AS High, min(Low) AS Low,
           min(Close) AS Close, min(Volume) AS Volume
    FROM (SELECT DISTINCT * FROM daily_bars WHERE Date IS NOT NULL)
    GROUP BY Symbol, Date
    HAVING count(*) = 1
),
requests AS (SELECT DISTINCT * FROM chart_requests),
typed AS (
    SELECT request_id, requested_at, period,
           NULLIF(upper(split_part(trim(symbol, ' '), '.', 1)), '') AS Symbol,
           CAST(timezone('UTC', requested_at) AS DATE) AS day
    FROM requests
)
SELECT t.request_id, t.Symbol,
       (SELECT max(k.Date) FROM keyed k WHERE k.Symbol = t.Symbol AND k.Date <= t.day) AS Date,
       (SELECT arg_max(k.Close, k.Date) FROM keyed k WHERE k.Symbol = t.Symbol AND k.Date <= t.day) AS Close
FROM typed t
