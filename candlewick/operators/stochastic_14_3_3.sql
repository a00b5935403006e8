-- Stochastic K and D (14, 3, 3) of adjusted close: range position over 14 bars (flat range under 1e-9 is NULL, within 1e-9 of an end snaps to it), smoothed twice.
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
, st AS (
    SELECT symbol, ts,
        CASE WHEN count(adj_close) OVER w = 14 AND max(adj_close) OVER w - min(adj_close) OVER w >= 1e-9
             THEN CASE WHEN adj_close - min(adj_close) OVER w < 1e-9 THEN 0.0
                       WHEN max(adj_close) OVER w - adj_close < 1e-9 THEN 100.0
                       ELSE 100 * (adj_close - min(adj_close) OVER w) / (max(adj_close) OVER w - min(adj_close) OVER w) END
        END AS raw
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
), kk AS (
    SELECT *, CASE WHEN count(raw) OVER w = 3 THEN avg(raw) OVER w END AS k
    FROM st WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, k, CASE WHEN count(k) OVER w = 3 THEN avg(k) OVER w END AS d
FROM kk WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
