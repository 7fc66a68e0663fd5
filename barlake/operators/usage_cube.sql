-- usage_cube: DuckDB statement of the query's result over the input tables.
WITH requests AS (
    SELECT DISTINCT request_id, session_id, upper(split_part(trim(symbol, ' '), '.', 1)) AS Symbol,
           coalesce(nullif(lower(trim(period, ' ')), ''), '1m') AS period,
           CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM chart_requests
),
listings AS (
    SELECT DISTINCT split_part(trim(ticker, ' '), '.', 1) AS Symbol, suffix, added_on, removed_on FROM universe
),
fitting AS (
    SELECT request_id, min(suffix) AS suffix
    FROM requests JOIN listings USING (Symbol)
    WHERE Symbol <> '' AND added_on <= day AND (removed_on IS NULL OR removed_on > day)
    GROUP BY request_id
    HAVING count(DISTINCT suffix) = 1
),
placed AS (
    SELECT requests.*, suffix FROM requests LEFT JOIN fitting USING (request_id)
)
SELECT CAST(grouping(suffix, period, day) AS INTEGER) AS level, suffix, period, day,
       count(*) AS requests, count(DISTINCT session_id) AS sessions
FROM placed
GROUP BY CUBE (suffix, period, day)
