SELECT line_no, row_number() OVER (ORDER BY ratio_precio DESC NULLS LAST, line_no) AS rank_no,
       id, titulo, link, barrio, tipo_propiedad, precio_usd, precio_predicho_usd, ratio_precio,
       CASE WHEN ratio_precio > 1 + s THEN 'buena_compra' WHEN ratio_precio < 1 - s THEN 'mala_compra'
            ELSE 'sin_clasificar' END AS clasificacion,
       fecha_prediccion
FROM (SELECT *, coalesce(stddev_samp(ratio_precio) OVER (), 0) AS s FROM finite_offers)
