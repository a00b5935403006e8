-- First and latest fetched values of every bar fetched in two or more versions.
WITH v AS (
    SELECT symbol, ts, fetched_at,
        CASE WHEN NOT isfinite(close) THEN NULL ELSE close END AS close,
        CASE WHEN NOT isfinite(adj_close) THEN NULL ELSE adj_close END AS adj_close
    FROM equity_bars
), per_day AS (
    SELECT symbol, ts,
        count(DISTINCT fetched_at) AS n_versions,
        min(fetched_at) AS first_fetched_at,
        max(fetched_at) AS last_fetched_at
    FROM v GROUP BY symbol, ts HAVING count(DISTINCT fetched_at) >= 2
), firsts AS (
    SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at) = 1
), lasts AS (
    SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC) = 1
)
SELECT p.symbol, p.ts, p.n_versions::BIGINT AS n_versions, p.first_fetched_at, p.last_fetched_at,
    f.close AS first_close, l.close AS last_close, f.adj_close AS first_adj_close, l.adj_close AS last_adj_close,
    l.adj_close / nullif(f.adj_close, 0) - 1 AS adj_change
FROM per_day p JOIN firsts f USING (symbol, ts) JOIN lasts l USING (symbol, ts)
