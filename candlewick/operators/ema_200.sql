-- Recursive EMA(200) of adjusted close, seeded with the first price; after g NULL prices the step is (b^(g+1)*y + a*x)/(b^(g+1) + a).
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
    WITH RECURSIVE e(symbol, n, ts, ema, g) AS (
        SELECT symbol, n, ts, x, 0 FROM s WHERE n = 1
        UNION ALL
        SELECT s.symbol, s.n, s.ts,
            CASE
                WHEN s.x IS NULL THEN e.ema
                WHEN e.ema IS NULL THEN s.x
                ELSE (pow(199.0 / 201.0, e.g + 1) * e.ema + (2.0 / 201.0) * s.x) / (pow(199.0 / 201.0, e.g + 1) + 2.0 / 201.0)
            END,
            CASE WHEN s.x IS NULL AND e.ema IS NOT NULL THEN e.g + 1 ELSE 0 END
        FROM e JOIN s ON s.symbol = e.symbol AND s.n = e.n + 1
    )
    SELECT * FROM e
)
SELECT symbol, ts, ema FROM r
