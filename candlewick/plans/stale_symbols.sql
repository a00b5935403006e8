-- Watchlist symbols whose latest clean bar is more than 7 days before the latest date in the raw bars.
WITH cur AS (
    SELECT * FROM equity_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC) = 1
), cleaned AS (
    SELECT symbol, ts,
        CASE WHEN NOT isfinite(open) THEN NULL ELSE open END AS open,
        CASE WHEN NOT isfinite(high) THEN NULL ELSE high END AS high,
        CASE WHEN NOT isfinite(low) THEN NULL ELSE low END AS low,
        CASE WHEN NOT isfinite(close) THEN NULL ELSE close END AS close,
        CASE WHEN NOT isfinite(adj_close) THEN NULL ELSE adj_close END AS adj_close,
        CASE WHEN NOT isfinite(volume) THEN NULL ELSE volume END AS volume,
        fetched_at
    FROM cur
), bars AS (
    SELECT * FROM cleaned
    WHERE NOT (coalesce(open < 0, false) OR coalesce(high < 0, false) OR coalesce(low < 0, false)
               OR coalesce(close < 0, false) OR coalesce(adj_close < 0, false))
      AND NOT coalesce(high < low, false)
)
, universe AS (
    SELECT regexp_extract(line, '^[\s\x{0B}\x{85}\p{Z}]*([^\s\x{0B}\x{85}\p{Z}]+)', 1) AS symbol
    FROM watchlist_lines WHERE list_name = 'equity'
), as_of AS (
    SELECT max(CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS d FROM equity_bars
), latest AS (
    SELECT symbol, max(ts) AS last_ts FROM bars WHERE symbol IN (SELECT symbol FROM universe) GROUP BY symbol
)
SELECT symbol, last_ts, CAST(date_diff('day', CAST(last_ts AT TIME ZONE 'UTC' AS DATE), (SELECT d FROM as_of)) AS INTEGER) AS age_days
FROM latest
WHERE date_diff('day', CAST(last_ts AT TIME ZONE 'UTC' AS DATE), (SELECT d FROM as_of)) > 7
