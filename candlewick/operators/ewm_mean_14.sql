-- Weight-normalised EWM mean (n = 14): numerator and weight sums decay by 13/14 on every bar; defined from the 14th non-NULL price.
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
    WITH RECURSIVE e(symbol, n, ts, num, den, seen) AS (
        SELECT symbol, n, ts, coalesce(x, 0.0)::DOUBLE, (CASE WHEN x IS NULL THEN 0.0 ELSE 1.0 END)::DOUBLE,
            CASE WHEN x IS NULL THEN 0 ELSE 1 END
        FROM s WHERE n = 1
        UNION ALL
        SELECT s.symbol, s.n, s.ts,
            e.num * 13.0 / 14.0 + coalesce(s.x, 0.0),
            e.den * 13.0 / 14.0 + CASE WHEN s.x IS NULL THEN 0.0 ELSE 1.0 END,
            e.seen + CASE WHEN s.x IS NULL THEN 0 ELSE 1 END
        FROM e JOIN s ON s.symbol = e.symbol AND s.n = e.n + 1
    )
    SELECT * FROM e
)
SELECT symbol, ts, CASE WHEN seen >= 14 THEN num / den END AS ewm FROM r
