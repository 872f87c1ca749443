SELECT (fecha_scrape AT TIME ZONE 'UTC')::DATE AS scrape_date, count(*) AS n_ads,
       count(*) FILTER (precio_usd IS NULL) AS n_without_usd,
       count(*) FILTER (least(precio, precio_usd) <= 0) AS n_bad_price,
       count(*) FILTER (least(superficie_cubierta, superficie_semicubierta, superficie_total) <= 0) AS n_bad_area,
       count(*) FILTER (ambientes < 1) AS n_bad_rooms
FROM curate_listings GROUP BY ALL
