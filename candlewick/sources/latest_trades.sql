-- Last trade with a positive price per market: greatest ts, ties to the greater tick_id.
SELECT symbol, currency, exchange,
    arg_max(price, (ts, tick_id)) AS price,
    max(ts) AS ts,
    arg_max(tick_id, (ts, tick_id)) AS tick_id
FROM trade_ticks
WHERE price > 0
GROUP BY symbol, currency, exchange
