-- pivot_anchor_prices: DuckDB statement of the query's result over the input tables.
WITH keyed AS (
    -- One row per (Symbol, Date): identical rows once, keys whose rows
    -- still differ dropped, NULL dates dropped.
    SELECT Symbol, Date, min(Open) AS Open, min(High) AS High, min(Low) AS Low,
           min(Close) AS Close, min(Volume) AS Volume
    FROM (SELECT DISTINCT * FROM daily_bars WHERE Date IS NOT NULL)
    GROUP BY Symbol, Date
    HAVING count(*) = 1
),
latest AS (SELECT Symbol, max(Date) AS L FROM keyed GROUP BY Symbol),
horizons AS (
    SELECT * FROM (VALUES ('1w', 0, 7), ('1m', 1, 0), ('3m', 3, 0), ('6m', 6, 0), ('1y', 12, 0), ('5y', 60, 0)) AS h(horizon, months, days)
),
cut AS (
    SELECT l.Symbol, h.horizon,
           CAST(CASE WHEN h.days > 0 THEN l.L - to_days(h.days) ELSE l.L - to_months(h.months) END AS DATE) AS cutoff
    FROM latest l, horizons h
),
eligible AS (
    SELECT k.Symbol, c.horizon, k.Date, k.Close
    FROM keyed k JOIN cut c ON k.Symbol = c.Symbol
    WHERE k.Date <= c.cutoff
),
anchor AS (SELECT Symbol, horizon, arg_max(Close, Date) AS price FROM eligible GROUP BY Symbol, horizon)
SELECT l.Symbol,
       max(price) FILTER (WHERE horizon = '1w') AS price_1w,
       max(price) FILTER (WHERE horizon = '1m') AS price_1m,
       max(price) FILTER (WHERE horizon = '3m') AS price_3m,
       max(price) FILTER (WHERE horizon = '6m') AS price_6m,
       max(price) FILTER (WHERE horizon = '1y') AS price_1y,
       max(price) FILTER (WHERE horizon = '5y') AS price_5y
FROM latest l LEFT JOIN anchor a ON l.Symbol = a.Symbol
GROUP BY l.Symbol
