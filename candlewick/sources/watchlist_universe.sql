-- Ordered, deduplicated symbols of the equity watchlist: first white-space token of each line.
WITH tokens AS (
    SELECT regexp_extract(line, '^[\s\x{0B}\x{85}\p{Z}]*([^\s\x{0B}\x{85}\p{Z}]+)', 1) AS symbol, line_no
    FROM watchlist_lines
    WHERE list_name = 'equity'
)
SELECT symbol, min(line_no)::BIGINT AS position
FROM tokens
WHERE symbol <> ''
GROUP BY symbol
