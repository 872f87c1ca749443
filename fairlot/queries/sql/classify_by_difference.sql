SELECT line_no, id, ratio_precio, if(precio_usd > 0, precio_predicho_usd - precio_usd, NULL) AS diferencia_usd,
       diferencia_usd / precio_usd * 100 AS diferencia_porcentual,
       CASE WHEN coalesce(precio_usd, 0) <= 0 THEN 'sin_clasificar' WHEN diferencia_porcentual > 10 THEN 'buena_compra'
            WHEN diferencia_porcentual < -10 THEN 'mala_compra' ELSE 'precio_justo' END AS clasificacion
FROM finite_offers
