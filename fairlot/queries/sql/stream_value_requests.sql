SELECT request_id, true AS accepted, []::VARCHAR[] AS bad_fields, log_precio_usd, precio_usd FROM value_requests
UNION ALL
SELECT request_id, false, bad_fields, NULL, NULL FROM reject_invalid_requests
