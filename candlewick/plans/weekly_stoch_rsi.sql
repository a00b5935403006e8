-- Weekly RSI(14) of adjusted close over Monday-to-Sunday weeks (empty weeks as gaps), and its stochastic K and D (14, 3, 3).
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
, dated AS (
    SELECT *, CAST(date_trunc('week', CAST(ts AT TIME ZONE 'UTC' AS DATE)) + INTERVAL 6 DAY AS DATE) AS week_end FROM bars
), agg AS (
    SELECT symbol, week_end,
        arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open,
        max(high) AS high, min(low) AS low,
        arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
        arg_max(adj_close, ts) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
        avg(volume) AS volume,
        count(*)::BIGINT AS n_bars
    FROM dated GROUP BY symbol, week_end
), spans AS (
    SELECT symbol, min(week_end) AS a, max(week_end) AS b FROM agg GROUP BY symbol
), weeks AS (
    SELECT symbol, CAST(w AS DATE) AS week_end FROM spans, generate_series(a, b, INTERVAL 7 DAY) AS g(w)
)
, weekly AS (
    SELECT w.symbol, w.week_end, a.open, a.high, a.low, a.close, a.adj_close, a.volume, coalesce(a.n_bars, 0)::BIGINT AS n_bars
FROM weeks w LEFT JOIN agg a USING (symbol, week_end)
)
, s AS (
    SELECT symbol, week_end, adj_close AS x, row_number() OVER (PARTITION BY symbol ORDER BY week_end) AS n FROM weekly
), r AS (
    WITH RECURSIVE e(symbol, n, week_end, x, g, l, m, chg) AS (
        SELECT symbol, n, week_end, x, 0.0::DOUBLE, 0.0::DOUBLE, 0, NULL::DOUBLE FROM s WHERE n = 1
        UNION ALL
        SELECT s.symbol, s.n, s.week_end, s.x,
            CASE WHEN s.x IS NOT NULL AND e.x IS NOT NULL THEN e.g * 13.0 / 14.0 + greatest(s.x - e.x, 0) ELSE e.g END,
            CASE WHEN s.x IS NOT NULL AND e.x IS NOT NULL THEN e.l * 13.0 / 14.0 + greatest(e.x - s.x, 0) ELSE e.l END,
            CASE WHEN s.x IS NOT NULL AND e.x IS NOT NULL THEN e.m + 1 ELSE e.m END,
            s.x - e.x
        FROM e JOIN s ON s.symbol = e.symbol AND s.n = e.n + 1
    )
    SELECT * FROM e
), rs AS (
    SELECT symbol, n, week_end, x AS adj_close,
        CASE WHEN chg IS NOT NULL AND m >= 14 AND g + l > 0 THEN 100 * g / (g + l) END AS rsi
    FROM r
), st AS (
    SELECT *,
        CASE WHEN count(rsi) OVER w = 14 AND max(rsi) OVER w - min(rsi) OVER w >= 1e-9
             THEN CASE WHEN rsi - min(rsi) OVER w < 1e-9 THEN 0.0
                       WHEN max(rsi) OVER w - rsi < 1e-9 THEN 100.0
                       ELSE 100 * (rsi - min(rsi) OVER w) / (max(rsi) OVER w - min(rsi) OVER w) END
        END AS raw
    FROM rs
    WINDOW w AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
), kk AS (
    SELECT *, CASE WHEN count(raw) OVER w = 3 THEN avg(raw) OVER w END AS k
    FROM st
    WINDOW w AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
), dd AS (
    SELECT *, CASE WHEN count(k) OVER w = 3 THEN avg(k) OVER w END AS d
    FROM kk
    WINDOW w AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT symbol, week_end, adj_close, rsi, k, d FROM dd
