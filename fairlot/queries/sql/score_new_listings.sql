SELECT line_no, id, titulo, link, barrio, tipo_propiedad, superficie_cubierta, ambientes, dormitorios, banos, antiguedad,
       expensas_usd, precio, moneda, precio_usd, exp(pred_log) AS precio_predicho_usd, '2026-09-01' AS fecha_prediccion
FROM curate_listings JOIN model_predictions ON source = 'raw' AND subject = line_no
