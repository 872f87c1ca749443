SELECT nullif(upper(regexp_replace(moneda, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS currency,
       count(*) AS n_ads, count(precio) AS n_priced, count(precio_usd) AS n_converted,
       count(*) FILTER (coalesce(tipo_cambio_ars_usd, 0) = 0) AS n_without_rate, median(precio_usd) AS median_usd
FROM curate_listings GROUP BY ALL
