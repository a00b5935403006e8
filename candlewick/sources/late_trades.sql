-- Distinct trades with a positive price received after their one-minute bucket start plus 11 minutes.
WITH trades AS (
    SELECT DISTINCT ON (tick_id) * FROM trade_ticks WHERE price > 0
)
SELECT tick_id, symbol, currency, exchange, ts, received_at, price,
    (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay_seconds
FROM trades
WHERE received_at > to_timestamp(floor(epoch(ts) / 60) * 60) + INTERVAL 11 MINUTE
