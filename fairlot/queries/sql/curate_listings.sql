WITH typed AS (
    SELECT line_no, id, link, titulo, descripcion, tipo_propiedad, idtipopropiedad, barrio, sub_barrio,
           n.precio, moneda, n.* EXCLUDE (line_no, precio), instant AS fecha_scrape, rate AS tipo_cambio_ars_usd
    FROM raw_listings JOIN parse_listing_numbers n USING (line_no) JOIN scrape_instants USING (line_no)
    LEFT JOIN fx_rates_by_date USING (scrape_date)
)
SELECT *,
       CASE upper(regexp_replace(moneda, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            WHEN 'USD' THEN precio WHEN 'ARS' THEN precio / nullif(tipo_cambio_ars_usd, 0) END AS precio_usd,
       expensas / nullif(tipo_cambio_ars_usd, 0) AS expensas_usd,
       (COLUMNS('^(expensas|superficie_.*|ambientes|dormitorios|banos|cocheras|antiguedad)$') IS NOT NULL)::INT AS "\1_informado"
FROM typed
