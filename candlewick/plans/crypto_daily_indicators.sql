-- Crypto daily indicator table per market (NULL exchange its own market): SMA/EMA of 50..200 bars and RSI(14) on close.
WITH good AS (
    SELECT fetch_id, symbol, currency, exchange, fetched_at, payload FROM pair_history
    WHERE json_valid(payload)
      AND coalesce(json_extract_string(payload, '$.Response'), '') = 'Success'
      AND coalesce(json_type(payload, '$.Data.Data'), '') = 'ARRAY'
), elements AS (
    SELECT fetch_id, symbol, currency, exchange, fetched_at,
        unnest(from_json(json_extract(payload, '$.Data.Data'),
            '[{"time":"BIGINT","open":"DOUBLE","high":"DOUBLE","low":"DOUBLE","close":"DOUBLE","volumefrom":"DOUBLE","volumeto":"DOUBLE"}]')) AS b
    FROM good
), keyed AS (
    SELECT symbol, currency, exchange, to_timestamp(b.time) AS ts,
        b.open AS open, b.high AS high, b.low AS low, b.close AS close,
        b.volumefrom AS volume_from, b.volumeto AS volume_to, fetch_id, fetched_at
    FROM elements
    WHERE NOT (coalesce(b.open = 0, false) AND coalesce(b.high = 0, false) AND coalesce(b.low = 0, false)
               AND coalesce(b.close = 0, false) AND coalesce(b.volumefrom = 0, false) AND coalesce(b.volumeto = 0, false))
), crypto_bars AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY symbol, currency, exchange, ts ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
, s AS (
    SELECT symbol, currency, exchange, ts, close AS x, row_number() OVER (PARTITION BY symbol, currency, exchange ORDER BY ts) AS n FROM crypto_bars
), r AS (
    WITH RECURSIVE e(symbol, currency, exchange, n, ts, x, e50, e100, e150, e200, gap, px, g, l, m, chg) AS (
        SELECT symbol, currency, exchange, n, ts, x, x, x, x, x, 0, x, 0.0::DOUBLE, 0.0::DOUBLE, 0, NULL::DOUBLE FROM s WHERE n = 1
        UNION ALL
        SELECT s.symbol, s.currency, s.exchange, s.n, s.ts, s.x,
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
        FROM e JOIN s ON s.symbol = e.symbol AND s.currency = e.currency
            AND s.exchange IS NOT DISTINCT FROM e.exchange AND s.n = e.n + 1
    )
    SELECT * FROM e
)
SELECT symbol, currency, exchange, ts, x AS price,
    CASE WHEN count(x) OVER w50 = 50 THEN avg(x) OVER w50 END AS sma_50,
    CASE WHEN count(x) OVER w100 = 100 THEN avg(x) OVER w100 END AS sma_100,
    CASE WHEN count(x) OVER w150 = 150 THEN avg(x) OVER w150 END AS sma_150,
    CASE WHEN count(x) OVER w200 = 200 THEN avg(x) OVER w200 END AS sma_200,
    e50 AS ema_50, e100 AS ema_100, e150 AS ema_150, e200 AS ema_200,
    CASE WHEN chg IS NOT NULL AND m >= 14 AND g + l > 0 THEN 100 * g / (g + l) END AS rsi
FROM r
WINDOW w50 AS (PARTITION BY symbol, currency, exchange ORDER BY n ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
    w100 AS (PARTITION BY symbol, currency, exchange ORDER BY n ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
    w150 AS (PARTITION BY symbol, currency, exchange ORDER BY n ROWS BETWEEN 149 PRECEDING AND CURRENT ROW),
    w200 AS (PARTITION BY symbol, currency, exchange ORDER BY n ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
