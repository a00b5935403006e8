-- Monday-to-Sunday weeks labelled by the Sunday, empty weeks included.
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
SELECT w.symbol, w.week_end, a.open, a.high, a.low, a.close, a.adj_close, a.volume, coalesce(a.n_bars, 0)::BIGINT AS n_bars
FROM weeks w LEFT JOIN agg a USING (symbol, week_end)
