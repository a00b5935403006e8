-- Per symbol data-quality counts of the raw vendor bars.
WITH days AS (
    SELECT symbol, ts,
        count(*) AS n_rows,
        count(DISTINCT fetched_at) AS n_versions,
        max(fetched_at) AS fetched_at
    FROM equity_bars GROUP BY symbol, ts
), cur AS (
    SELECT * FROM equity_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC) = 1
), checked AS (
    SELECT c.symbol, c.ts,
        c.adj_close IS NULL OR NOT isfinite(c.adj_close) AS missing_price,
        (coalesce(isfinite(c.open) AND c.open < 0, false) OR coalesce(isfinite(c.high) AND c.high < 0, false)
         OR coalesce(isfinite(c.low) AND c.low < 0, false) OR coalesce(isfinite(c.close) AND c.close < 0, false)
         OR coalesce(isfinite(c.adj_close) AND c.adj_close < 0, false)
         OR coalesce(isfinite(c.high) AND isfinite(c.low) AND c.high < c.low, false)) AS rejected
    FROM cur c
)
SELECT d.symbol,
    sum(d.n_rows)::BIGINT AS n_rows,
    count(*)::BIGINT AS n_days,
    sum(d.n_rows - d.n_versions)::BIGINT AS n_repeats,
    count(*) FILTER (WHERE d.n_versions >= 2)::BIGINT AS n_restated,
    count(*) FILTER (WHERE k.missing_price)::BIGINT AS n_missing_price,
    count(*) FILTER (WHERE k.rejected)::BIGINT AS n_quarantined,
    count(*) FILTER (WHERE d.fetched_at > d.ts + INTERVAL 3 DAY)::BIGINT AS n_late,
    min(d.ts) AS first_ts,
    max(d.ts) AS last_ts
FROM days d JOIN checked k USING (symbol, ts)
GROUP BY d.symbol
