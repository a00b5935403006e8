-- The crypto rules on hourly bars from trades on one exchange in USD: latest 1000 hourly bars per watched coin, judged on the latest.
WITH universe AS (
    SELECT regexp_extract(line, '^[\s\x{0B}\x{85}\p{Z}]*([^\s\x{0B}\x{85}\p{Z}]+)', 1) AS symbol, min(line_no) AS position FROM watchlist_lines WHERE list_name = 'crypto' GROUP BY 1
), trades AS (
    SELECT DISTINCT ON (tick_id) * FROM trade_ticks
    WHERE exchange = 'Kestrelex' AND currency = 'USD' AND price > 0
), hourly AS (
    SELECT symbol, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS bucket_start, arg_max(price, (ts, tick_id)) AS close
    FROM trades WHERE symbol IN (SELECT symbol FROM universe) GROUP BY 1, 2
), last_bucket AS (
    SELECT max(bucket_start) AS t FROM hourly
), as_of AS (
    SELECT CAST((SELECT t FROM last_bucket) AT TIME ZONE 'UTC' AS DATE) AS d
), capped AS (
    SELECT symbol, bucket_start AS ts, close FROM hourly
    WHERE bucket_start <= (SELECT t FROM last_bucket)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bucket_start DESC) <= 1000
), s AS (
    SELECT symbol, ts, close AS x, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM capped
), r AS (
    WITH RECURSIVE e(symbol, n, ts, x, e50, e200, gap, px, g, l, m, chg) AS (
        SELECT symbol, n, ts, x, x, x, 0, x, 0.0::DOUBLE, 0.0::DOUBLE, 0, NULL::DOUBLE FROM s WHERE n = 1
        UNION ALL
        SELECT s.symbol, s.n, s.ts, s.x,
            CASE
                WHEN s.x IS NULL THEN e.e50
                WHEN e.e50 IS NULL THEN s.x
                ELSE (pow(49.0 / 51.0, e.gap + 1) * e.e50 + 2.0 / 51.0 * s.x) / (pow(49.0 / 51.0, e.gap + 1) + 2.0 / 51.0)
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
), flagged AS (
    SELECT symbol, ts, n, x AS price, e50, e200,
        CASE WHEN chg IS NOT NULL AND m >= 14 AND g + l > 0 THEN 100 * g / (g + l) END AS rsi,
        lag(e200, 4) OVER w AS e200_4, lag(x, 4) OVER w AS price_4
    FROM r WINDOW w AS (PARTITION BY symbol ORDER BY n)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY n DESC) = 1
), hits AS (
    SELECT symbol, ts, 'RSI' AS rule FROM flagged WHERE n >= 5 AND rsi <= 30
    UNION ALL SELECT symbol, ts, 'EMA_200' FROM flagged WHERE n >= 5 AND e200_4 > price_4 AND e200 < price
    UNION ALL SELECT symbol, ts, 'EMA_50' FROM flagged WHERE n >= 5 AND e50 / nullif(price, 0) BETWEEN 0.97 AND 1.03
    UNION ALL SELECT symbol, ts, 'EMA_200_vicinity' FROM flagged WHERE n >= 5 AND e200 / nullif(price, 0) BETWEEN 0.97 AND 1.03
)
SELECT 'crypto_hourly' AS screen, (SELECT d FROM as_of) AS as_of, rule, symbol, ts FROM hits
