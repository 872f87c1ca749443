SELECT line_no, id, precio_usd AS precio_real_usd, precio_predicho_usd AS precio_pred_usd,
       ln(precio_pred_usd) - ln(precio_real_usd) AS residuo_log, precio_pred_usd - precio_real_usd AS residuo_usd,
       precio_pred_usd / precio_real_usd - 1 AS error_relativo
FROM finite_offers WHERE precio_usd >= 1000 AND precio_predicho_usd > 0
