-- Market days strictly between a symbol's first and last present day on which it has no bar.
WITH cur AS (
    SELECT DISTINCT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM equity_bars
), calendar AS (
    SELECT DISTINCT day FROM cur
), span AS (
    SELECT symbol, min(day) AS first_day, max(day) AS last_day FROM cur GROUP BY symbol
)
SELECT s.symbol, c.day
FROM span s JOIN calendar c ON c.day > s.first_day AND c.day < s.last_day
WHERE NOT EXISTS (SELECT 1 FROM cur p WHERE p.symbol = s.symbol AND p.day = c.day)
