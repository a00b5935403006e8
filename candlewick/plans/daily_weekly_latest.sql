-- Each symbol's latest daily indicators with the weekly RSI, K and D of the week holding that bar, from bars up to it.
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
, wstate AS (
    SELECT dd.symbol, dd.week_end,
        lag(r.g) OVER w AS pg, lag(r.l) OVER w AS pl, lag(r.m) OVER w AS pm, lag(dd.adj_close) OVER w AS pclose,
        count(dd.rsi) OVER w13 AS rn, min(dd.rsi) OVER w13 AS rlo, max(dd.rsi) OVER w13 AS rhi,
        count(dd.raw) OVER w2 AS qn, sum(dd.raw) OVER w2 AS qs,
        count(dd.k) OVER w2 AS kn, sum(dd.k) OVER w2 AS ks
    FROM dd JOIN r USING (symbol, n)
    WINDOW w AS (PARTITION BY dd.symbol ORDER BY dd.n),
        w13 AS (PARTITION BY dd.symbol ORDER BY dd.n ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING),
        w2 AS (PARTITION BY dd.symbol ORDER BY dd.n ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
), dx AS (
    SELECT symbol, ts, adj_close AS x, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM bars
), dr AS (
    WITH RECURSIVE e(symbol, n, ts, x, e50, e200, gap, px, g, l, m, chg) AS (
        SELECT symbol, n, ts, x, x, x, 0, x, 0.0::DOUBLE, 0.0::DOUBLE, 0, NULL::DOUBLE FROM dx WHERE n = 1
        UNION ALL
        SELECT dx.symbol, dx.n, dx.ts, dx.x,
            CASE
                WHEN dx.x IS NULL THEN e.e50
                WHEN e.e50 IS NULL THEN dx.x
                ELSE (pow(49.0 / 51.0, e.gap + 1) * e.e50 + 2.0 / 51.0 * dx.x) / (pow(49.0 / 51.0, e.gap + 1) + 2.0 / 51.0)
            END,
            CASE
                WHEN dx.x IS NULL THEN e.e200
                WHEN e.e200 IS NULL THEN dx.x
                ELSE (pow(199.0 / 201.0, e.gap + 1) * e.e200 + 2.0 / 201.0 * dx.x) / (pow(199.0 / 201.0, e.gap + 1) + 2.0 / 201.0)
            END,
            CASE WHEN dx.x IS NULL AND e.e50 IS NOT NULL THEN e.gap + 1 ELSE 0 END,
            dx.x,
            CASE WHEN dx.x IS NOT NULL AND e.px IS NOT NULL THEN e.g * 13.0 / 14.0 + greatest(dx.x - e.px, 0) ELSE e.g END,
            CASE WHEN dx.x IS NOT NULL AND e.px IS NOT NULL THEN e.l * 13.0 / 14.0 + greatest(e.px - dx.x, 0) ELSE e.l END,
            CASE WHEN dx.x IS NOT NULL AND e.px IS NOT NULL THEN e.m + 1 ELSE e.m END,
            dx.x - e.px
        FROM e JOIN dx ON dx.symbol = e.symbol AND dx.n = e.n + 1
    )
    SELECT * FROM e
), daily AS (
    SELECT symbol, ts, n AS bar_no, x AS price, e50, e200,
        CASE WHEN chg IS NOT NULL AND m >= 14 AND g + l > 0 THEN 100 * g / (g + l) END AS rsi,
        CAST(date_trunc('week', CAST(ts AT TIME ZONE 'UTC' AS DATE)) + INTERVAL 6 DAY AS DATE) AS week_end
    FROM dr
), partial AS (
    SELECT d.*, s.pg, s.pl, s.pm, s.rn, s.rlo, s.rhi, s.qn, s.qs, s.kn, s.ks,
        last_value(d.price IGNORE NULLS) OVER (PARTITION BY d.symbol, d.week_end ORDER BY d.ts ROWS UNBOUNDED PRECEDING)
            - s.pclose AS wchg
    FROM daily d JOIN wstate s USING (symbol, week_end)
), wr AS (
    SELECT *,
        CASE WHEN wchg IS NOT NULL AND coalesce(pm, 0) + 1 >= 14
                  AND (13.0 / 14.0 * coalesce(pg, 0) + greatest(wchg, 0)) + (13.0 / 14.0 * coalesce(pl, 0) + greatest(-wchg, 0)) > 0
             THEN 100 * (13.0 / 14.0 * coalesce(pg, 0) + greatest(wchg, 0))
                  / ((13.0 / 14.0 * coalesce(pg, 0) + greatest(wchg, 0)) + (13.0 / 14.0 * coalesce(pl, 0) + greatest(-wchg, 0)))
        END AS wrsi
    FROM partial
), wraw AS (
    SELECT *,
        CASE WHEN rn = 13 AND wrsi IS NOT NULL AND greatest(rhi, wrsi) - least(rlo, wrsi) >= 1e-9
             THEN CASE WHEN wrsi - least(rlo, wrsi) < 1e-9 THEN 0.0
                       WHEN greatest(rhi, wrsi) - wrsi < 1e-9 THEN 100.0
                       ELSE 100 * (wrsi - least(rlo, wrsi)) / (greatest(rhi, wrsi) - least(rlo, wrsi)) END
        END AS wq
    FROM wr
), wkd AS (
    SELECT *, CASE WHEN qn = 2 AND wq IS NOT NULL THEN (qs + wq) / 3 END AS wk FROM wraw
), flagged AS (
    SELECT *, CASE WHEN kn = 2 AND wk IS NOT NULL THEN (ks + wk) / 3 END AS wd,
        lag(e200, 4) OVER w AS e200_4, lag(price, 4) OVER w AS price_4,
        CASE WHEN price >= e200 THEN 1 ELSE 0 END AS pass
    FROM wkd WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), support AS (
    SELECT *,
        sum(pass) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
            + first_value(pass) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS passes
    FROM flagged
), hits AS (
    SELECT symbol, ts, 'RSI' AS rule FROM support WHERE bar_no >= 5 AND rsi <= 30
    UNION ALL SELECT symbol, ts, 'EMA_200' FROM support WHERE bar_no >= 5 AND e200_4 > price_4 AND e200 < price
    UNION ALL SELECT symbol, ts, 'EMA_50' FROM support WHERE bar_no >= 5 AND e50 / nullif(price, 0) BETWEEN 0.98 AND 1.02
    UNION ALL SELECT symbol, ts, 'EMA_200_vicinity' FROM support
        WHERE bar_no >= 13 AND passes >= 10 AND pass = 1 AND e200 / nullif(price, 0) BETWEEN 0.98 AND 1.02
    UNION ALL SELECT symbol, ts, 'weekly_stochRSI' FROM support
        WHERE bar_no >= 5 AND ((wk <= 20 AND wd <= 20 AND wk / nullif(wd, 0) BETWEEN 0.8 AND 1.2) OR wk = 0 OR wd = 0)
)
SELECT symbol, ts, price, e50 AS ema_50, e200 AS ema_200, rsi, week_end, wrsi AS weekly_rsi, wk AS k, wd AS d
FROM flagged
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1
