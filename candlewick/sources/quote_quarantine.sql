-- Distinct stored spot responses without a usable price map, with the reason.
WITH quotes AS (
    SELECT DISTINCT ON (quote_id) * FROM spot_quotes
), members AS (
    SELECT quote_id, json_type(payload, '$."' || k || '"') AS t
    FROM quotes, unnest(json_keys(payload)) AS u(k)
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), numeric_maps AS (
    SELECT quote_id FROM quotes WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    EXCEPT
    SELECT quote_id FROM members WHERE t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT quote_id, symbol, exchange, ts,
    CASE
        WHEN NOT json_valid(payload) THEN 'unparseable'
        WHEN json_type(payload) = 'OBJECT' AND json_extract_string(payload, '$.Response') IS NOT NULL
             AND json_extract_string(payload, '$.Response') <> 'Success' THEN 'error_response'
        ELSE 'not_a_price_map'
    END AS reason,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_extract_string(payload, '$.Message') END AS message
FROM quotes
WHERE quote_id NOT IN (SELECT quote_id FROM numeric_maps)
