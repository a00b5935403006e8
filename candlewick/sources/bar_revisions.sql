-- Crypto market days whose close differs between the good responses that hold them.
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
), crypto_bars_unused AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY symbol, currency, exchange, ts ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT symbol, currency, exchange, ts,
    count(*)::BIGINT AS n_payloads, min(close) AS min_close, max(close) AS max_close,
    arg_max(close, (fetched_at, fetch_id)) AS final_close
FROM keyed
GROUP BY symbol, currency, exchange, ts
HAVING count(DISTINCT close) >= 2
