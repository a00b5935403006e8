-- Latest spot price per coin, exchange and quote currency.
WITH quotes AS (
    SELECT DISTINCT ON (quote_id) * FROM spot_quotes
), objects AS (
    SELECT * FROM quotes
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), members AS (
    SELECT quote_id, symbol, exchange, ts, k, json_type(payload, '$."' || k || '"') AS t,
        json_extract(payload, '$."' || k || '"') AS v
    FROM objects, unnest(json_keys(payload)) AS u(k)
), valid AS (
    SELECT quote_id FROM objects
    EXCEPT
    SELECT quote_id FROM members WHERE t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), prices AS (
    SELECT m.quote_id, m.symbol, m.exchange, m.ts, upper(trim(m.k)) AS currency, CAST(m.v AS DOUBLE) AS price
    FROM members m JOIN valid USING (quote_id)
)
SELECT symbol, exchange, currency,
    arg_max(price, (ts, quote_id)) AS price, max(ts) AS ts, arg_max(quote_id, (ts, quote_id)) AS quote_id
FROM prices GROUP BY symbol, exchange, currency
