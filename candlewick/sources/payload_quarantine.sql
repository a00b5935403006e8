-- Stored history responses that cannot be used: not JSON, or not a successful response with a bar array.
SELECT fetch_id, symbol, currency, exchange, fetched_at,
    CASE WHEN NOT json_valid(payload) THEN 'unparseable' ELSE 'error_response' END AS reason,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.Message') END AS message
FROM pair_history
WHERE NOT json_valid(payload)
   OR coalesce(json_extract_string(payload, '$.Response'), '') <> 'Success'
   OR coalesce(json_type(payload, '$.Data.Data'), '') <> 'ARRAY'
