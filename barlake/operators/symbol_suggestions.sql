-- symbol_suggestions: DuckDB statement of the query's result over the input tables.
WITH known AS (
    SELECT DISTINCT Symbol FROM daily_bars
),
typed AS (
    SELECT upper(split_part(trim(symbol, ' '), '.', 1)) AS Typed, count(DISTINCT request_id) AS requests
    FROM chart_requests
    GROUP BY ALL
),
near AS (
    -- levenshtein counts bytes here; one sign for each character beyond ASCII makes it count characters.
    SELECT Typed, requests, Symbol, levenshtein(regexp_replace(Typed, '[^ -~]', '?', 'g'), Symbol) AS edits
    FROM typed, known
    WHERE Typed <> '' AND Typed NOT IN (SELECT Symbol FROM known)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Typed ORDER BY edits, Symbol) AS rank FROM near WHERE edits <= 2
)
SELECT Typed, requests, CAST(rank AS INTEGER) AS rank, Symbol, CAST(edits AS INTEGER) AS edits
FROM ranked
WHERE rank <= 3
