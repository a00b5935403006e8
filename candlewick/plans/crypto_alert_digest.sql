-- The crypto alert message: one row with a section per rule, symbols in watchlist order, only when some rule matched.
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

, universe AS (
    SELECT regexp_extract(line, '^[\s\x{0B}\x{85}\p{Z}]*([^\s\x{0B}\x{85}\p{Z}]+)', 1) AS symbol, min(line_no) AS position FROM watchlist_lines WHERE list_name = 'crypto' GROUP BY 1
), as_of AS (
    SELECT max(CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS d FROM crypto_bars
), capped AS (
    SELECT symbol, ts, close FROM crypto_bars
    WHERE currency = 'USD' AND exchange IS NULL AND symbol IN (SELECT symbol FROM universe)
      AND CAST(ts AT TIME ZONE 'UTC' AS DATE) <= (SELECT d FROM as_of)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 1000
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
, lists AS (
    SELECT h.rule, string_agg(h.symbol, ' ' ORDER BY u.position) AS syms
    FROM hits h JOIN universe u USING (symbol) GROUP BY h.rule
)
SELECT 'crypto' AS screen, (SELECT d FROM as_of) AS as_of, 'crypto event' AS subject,
    'stock ticker RSI around 30 ' || chr(10) || 'possible long entry ' || chr(10) || 'ticker/s: ' || chr(10) || '' || coalesce(max(syms) FILTER (WHERE rule = 'RSI'), '') || '' || chr(10) || '' || chr(10) || '' ||
        'went above 200 EMA recently ' || chr(10) || 'possible long entry ' || chr(10) || 'ticker/s: ' || chr(10) || '' || coalesce(max(syms) FILTER (WHERE rule = 'EMA_200'), '') || '' || chr(10) || '' || chr(10) || '' ||
        'in vicinity of 50 EMA ' || chr(10) || 'alerting ' || chr(10) || 'ticker/s: ' || chr(10) || '' || coalesce(max(syms) FILTER (WHERE rule = 'EMA_50'), '') || '' || chr(10) || '' || chr(10) || '' ||
        'in vicinity of 200 EMA ' || chr(10) || 'strong alert - support/resistance ' || chr(10) || 'ticker/s: ' || chr(10) || '' || coalesce(max(syms) FILTER (WHERE rule = 'EMA_200_vicinity'), '') || '' || chr(10) || '' || chr(10) || '' AS body
FROM lists
HAVING count(*) > 0
