-- RSI(14) in the decayed-sum form: G and L decay by 13/14 per valid change; rsi = 100 G / (G + L) from the 14th valid change.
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
, s AS (
    SELECT symbol, ts, adj_close AS x, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM bars
), r AS (
    WITH RECURSIVE e(symbol, n, ts, x, g, l, m, d) AS (
        SELECT symbol, n, ts, x, 0.0::DOUBLE, 0.0::DOUBLE, 0, NULL::DOUBLE FROM s WHERE n = 1
        UNION ALL
        SELECT s.symbol, s.n, s.ts, s.x,
            CASE WHEN s.x IS NOT NULL AND e.x IS NOT NULL THEN e.g * 13.0 / 14.0 + greatest(s.x - e.x, 0) ELSE e.g END,
            CASE WHEN s.x IS NOT NULL AND e.x IS NOT NULL THEN e.l * 13.0 / 14.0 + greatest(e.x - s.x, 0) ELSE e.l END,
            CASE WHEN s.x IS NOT NULL AND e.x IS NOT NULL THEN e.m + 1 ELSE e.m END,
            s.x - e.x
        FROM e JOIN s ON s.symbol = e.symbol AND s.n = e.n + 1
    )
    SELECT * FROM e
)
SELECT symbol, ts,
    CASE WHEN d IS NOT NULL AND m >= 14 AND g + l > 0 THEN 100 * g / (g + l) END AS rsi
FROM r
