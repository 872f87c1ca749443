WITH downloads AS (
    SELECT market, reply_id, if(json_valid(body), body, NULL) AS valid, json_extract(valid, '$[*]') AS entries
    FROM fx_replies WHERE fecha IS NULL AND http_status = 200
), newest AS (
    SELECT * FROM downloads
    WHERE json_type(valid) = 'ARRAY' AND list_bool_and([json_type(e) = 'OBJECT' FOR e IN entries])
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY market)
), listed AS (
    SELECT market, generate_subscripts(entries, 1) AS entry_no, reply_id, unnest(entries) AS entry FROM newest
)
SELECT market, entry_no, reply_id, entry ->> 'fecha' AS fecha,
       try_cast(entry ->> 'compra' AS DOUBLE) AS compra, try_cast(entry ->> 'venta' AS DOUBLE) AS venta,
       count(fecha) OVER (PARTITION BY market, fecha) > 1 AS repeated
FROM listed
