SELECT line_no,
       coalesce(superficie_cubierta, median(superficie_cubierta) OVER ()) AS superficie_cubierta,
       coalesce(ambientes, median(ambientes) OVER ()) AS ambientes,
       coalesce(dormitorios, median(dormitorios) OVER ()) AS dormitorios,
       coalesce(banos, median(banos) OVER ()) AS banos,
       coalesce(antiguedad, median(antiguedad) OVER ()) AS antiguedad,
       coalesce(expensas_usd, median(expensas_usd) OVER ()) AS expensas_usd,
       superficie_cubierta_informado, ambientes_informado, dormitorios_informado, banos_informado, antiguedad_informado,
       expensas_informado, coalesce(area.code, -1) AS barrio_ordinal, coalesce(kind.code, -1) AS tipo_propiedad_ordinal,
       precio_usd, ln(precio_usd) AS log_precio_usd
FROM flagged_archive
LEFT JOIN category_price_order area ON area.column_name = 'barrio' AND area.category = barrio
LEFT JOIN category_price_order kind ON kind.column_name = 'tipo_propiedad' AND kind.category = tipo_propiedad
WHERE precio_usd >= 1000
