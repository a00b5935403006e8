-- Every bar within 2% of EMA(200) (EMA over price) on which support is forming (first bar plus the 13 ending here: 10 at or above, and this one).
WITH di AS (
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
    WITH RECURSIVE e(symbol, n, ts, x, e50, e100, e150, e200, gap, px, g, l, m, chg) AS (
        SELECT symbol, n, ts, x, x, x, x, x, 0, x, 0.0::DOUBLE, 0.0::DOUBLE, 0, NULL::DOUBLE FROM s WHERE n = 1
        UNION ALL
        SELECT s.symbol, s.n, s.ts, s.x,
            CASE
                WHEN s.x IS NULL THEN e.e50
                WHEN e.e50 IS NULL THEN s.x
                ELSE (pow(49.0 / 51.0, e.gap + 1) * e.e50 + 2.0 / 51.0 * s.x) / (pow(49.0 / 51.0, e.gap + 1) + 2.0 / 51.0)
            END,
            CASE
                WHEN s.x IS NULL THEN e.e100
                WHEN e.e100 IS NULL THEN s.x
                ELSE (pow(99.0 / 101.0, e.gap + 1) * e.e100 + 2.0 / 101.0 * s.x) / (pow(99.0 / 101.0, e.gap + 1) + 2.0 / 101.0)
            END,
            CASE
                WHEN s.x IS NULL THEN e.e150
                WHEN e.e150 IS NULL THEN s.x
                ELSE (pow(149.0 / 151.0, e.gap + 1) * e.e150 + 2.0 / 151.0 * s.x) / (pow(149.0 / 151.0, e.gap + 1) + 2.0 / 151.0)
            END,
            CASE
                WHEN s.x IS NULL THEN e.e200
                WHEN e.e200 IS NULL THEN s.x
                ELSE (pow(199.0 / 201.0, e.gap + 1) * e.e200 + 2.0 / 201.0 * s.x) / (pow(199.0 / 201.0, e.gap + 1) + 2.0 / 201.0)
            END,
            CASE WHEN s.x IS NULL AND e.e50 IS NOT NULL THEN e.gap + 1 ELSE 0 END,
            s.x,
            CASE WHEN s.x IS NOT NULL AND e.px IS NOT NULL THEN e.g * 13.0 / 14.0 + greatest(s.x - e.px, 0) ELSE e.g END,
            CASE WHEN s.x IS NOT NULL AND e.px IS NOT NULL THEN e.l * 13.0 / 14.0 + greatest(e.px - s.x, 0) ELSE e.l END,
            CASE WHEN s.x IS NOT NULL AND e.px IS NOT NULL THEN e.m + 1 ELSE e.m END,
            s.x - e.px
        FROM e JOIN s ON s.symbol = e.symbol AND s.n = e.n + 1
    )
    SELECT * FROM e
)
SELECT symbol, ts, x AS price,
    CASE WHEN count(x) OVER w50 = 50 THEN avg(x) OVER w50 END AS sma_50,
    CASE WHEN count(x) OVER w100 = 100 THEN avg(x) OVER w100 END AS sma_100,
    CASE WHEN count(x) OVER w150 = 150 THEN avg(x) OVER w150 END AS sma_150,
    CASE WHEN count(x) OVER w200 = 200 THEN avg(x) OVER w200 END AS sma_200,
    e50 AS ema_50, e100 AS ema_100, e150 AS ema_150, e200 AS ema_200,
    CASE WHEN chg IS NOT NULL AND m >= 14 AND g + l > 0 THEN 100 * g / (g + l) END AS rsi
FROM r
WINDOW w50 AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
    w100 AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
    w150 AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 149 PRECEDING AND CURRENT ROW),
    w200 AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS bar_no FROM di
)
SELECT symbol, ts FROM (
    SELECT symbol, ts, bar_no, price, ema_200, pass,
        sum(pass) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
            + first_value(pass) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS passes
    FROM (SELECT *, CASE WHEN price >= ema_200 THEN 1 ELSE 0 END AS pass FROM ranked)
) WHERE bar_no >= 13 AND passes >= 10 AND pass = 1 AND ema_200 / nullif(price, 0) BETWEEN 0.98 AND 1.02
