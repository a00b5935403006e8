-- Equity watchlist symbols with fewer than 5 bars from 2017-10-01 to the latest date in the raw bars, with the reason.
WITH cur AS (
    SELECT * FROM equity_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC) = 1
), cleaned AS (
    SELECT symbol, ts,
        CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
        CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
        CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
        CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
        CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
        CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
        fetched_at
    FROM cur
), bars AS (
    SELECT * FROM cleaned
    WHERE NOT (coalesce(open < 0, false) OR coalesce(high < 0, false) OR coalesce(low < 0, false)
               OR coalesce(close < 0, false) OR coalesce(adj_close < 0, false))
      AND NOT coalesce(high < low, false)
)

, universe AS (
    SELECT DISTINCT regexp_extract(line, '^[\s\x{0B}\x{85}\p{Z}]*([^\s\x{0B}\x{85}\p{Z}]+)', 1) AS symbol FROM watchlist_lines WHERE list_name = 'equity'
), as_of AS (
    SELECT max(CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS d FROM equity_bars
), counts AS (
    SELECT symbol, count(*) AS n FROM bars
    WHERE ts >= TIMESTAMPTZ '2017-10-01 00:00:00+00' AND CAST(ts AT TIME ZONE 'UTC' AS DATE) <= (SELECT d FROM as_of)
    GROUP BY symbol
)
SELECT 'equity' AS screen, (SELECT d FROM as_of) AS as_of, u.symbol,
    CASE WHEN coalesce(c.n, 0) = 0 THEN 'no_data' ELSE 'short_history' END AS reason,
    coalesce(c.n, 0)::BIGINT AS n_bars
FROM universe u LEFT JOIN counts c USING (symbol)
WHERE u.symbol <> '' AND coalesce(c.n, 0) < 5
