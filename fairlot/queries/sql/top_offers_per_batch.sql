SELECT fecha_prediccion, rank_no, line_no, id, titulo, barrio, tipo_propiedad, precio_usd, precio_predicho_usd, ratio_precio
FROM stream_rank_offers WHERE fecha_prediccion IS NOT NULL AND rank_no <= 10
