WITH days AS (
    SELECT scrape_date, count(*) AS n_ads FROM scrape_instants WHERE scrape_date IS NOT NULL GROUP BY ALL
), saved AS (
    SELECT fecha, arg_max(try_cast(venta AS DOUBLE), line_no) AS rate
    FROM fx_history WHERE isfinite(try_cast(venta AS DOUBLE)) GROUP BY ALL
), answers AS (
    SELECT reply_id, try_cast(fecha AS DATE) AS day, if(json_valid(body), body, NULL) AS valid,
           try_cast(coalesce(valid ->> '$.venta', valid ->> '$[0].venta') AS DOUBLE) AS rate
    FROM fx_replies WHERE market = 'blue' AND http_status = 200
), nearest AS (
    SELECT scrape_date, first(rate ORDER BY day DESC, reply_id DESC) AS rate, max(day) AS day
    FROM days JOIN answers ON day BETWEEN scrape_date - 6 AND scrape_date WHERE isfinite(rate) GROUP BY ALL
)
SELECT scrape_date, n_ads, coalesce(saved.rate, nearest.rate) AS rate,
       if(saved.rate IS NULL, day, scrape_date) AS quoted_on,
       CASE WHEN saved.rate IS NOT NULL THEN 'history' WHEN day IS NOT NULL THEN 'service' ELSE 'none' END AS origin
FROM days LEFT JOIN nearest USING (scrape_date) LEFT JOIN saved ON fecha = scrape_date::VARCHAR
