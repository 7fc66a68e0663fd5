-- missing_sessions: DuckDB statement of the query's result over the input tables.
WITH keyed AS (
    SELECT Symbol, Date
    FROM (SELECT DISTINCT * FROM daily_bars WHERE Date IS NOT NULL)
    GROUP BY Symbol, Date
    HAVING count(*) = 1
),
pairs AS (
    SELECT DISTINCT split_part(trim(ticker), '.', 1) AS Symbol, split_part(trim(ticker), '.', -1) AS suffix FROM universe
),
exchange_of AS (SELECT Symbol, min(suffix) AS suffix FROM pairs GROUP BY Symbol HAVING count(*) = 1),
bars AS (SELECT k.Symbol, k.Date, e.suffix FROM keyed k JOIN exchange_of e ON k.Symbol = e.Symbol),
sessions AS (SELECT DISTINCT suffix, Date FROM bars),
spans AS (SELECT Symbol, suffix, min(Date) AS first_day, max(Date) AS last_day FROM bars GROUP BY Symbol, suffix)
SELECT p.Symbol, p.suffix, s.Date
FROM spans p JOIN sessions s ON p.suffix = s.suffix AND s.Date > p.first_day AND s.Date < p.last_day
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.Symbol = p.Symbol AND b.Date = s.Date)
