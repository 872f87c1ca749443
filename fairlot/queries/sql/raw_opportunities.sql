-- Every raw line as the store would hold it.
SELECT line_no, id, titulo, link, barrio, tipo_propiedad, precio_usd, precio_predicho_usd,
       precio_predicho_usd / nullif(precio_usd, 0) AS ratio_precio,
       if(precio_usd > 0, precio_predicho_usd - precio_usd, NULL) AS diferencia_usd,
       diferencia_usd / precio_usd * 100 AS diferencia_porcentual,
       CASE WHEN diferencia_usd IS NULL THEN 'sin_clasificar' WHEN diferencia_porcentual > 10 THEN 'buena_compra'
            WHEN diferencia_porcentual < -10 THEN 'mala_compra' ELSE 'precio_justo' END AS clasificacion,
       (SELECT modelo_version FROM champion_bundle) AS modelo_version, fecha_prediccion,
       TIMESTAMPTZ '2026-09-01 11:00:00+00' AS actualizado_en
FROM score_new_listings
