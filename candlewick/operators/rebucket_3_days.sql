-- Crypto daily bars aggregated into 3-day buckets aligned to 1970-01-01.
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
, bucketed AS (
    SELECT *, CAST(DATE '1970-01-01' + CAST(3 * floor(date_diff('day', DATE '1970-01-01', CAST(ts AT TIME ZONE 'UTC' AS DATE)) / 3) AS INTEGER) AS TIMESTAMP) AS bucket_start
    FROM crypto_bars
)
SELECT symbol, currency, exchange, bucket_start AT TIME ZONE 'UTC' AS bucket_start,
    arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open,
    max(high) AS high, min(low) AS low,
    arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
    sum(volume_from) AS volume_from, sum(volume_to) AS volume_to, count(*)::BIGINT AS n_bars
FROM bucketed GROUP BY symbol, currency, exchange, bucket_start
