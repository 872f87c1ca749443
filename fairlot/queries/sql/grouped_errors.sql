SELECT CASE 0 WHEN grouping(tipo_propiedad) THEN 'tipo_propiedad' WHEN grouping(barrio) THEN 'barrio'
            WHEN grouping(ambientes) THEN 'ambientes' END AS dimension,
       coalesce(tipo_propiedad, barrio) AS category, ambientes AS rooms, count(*) AS n,
       sqrt(avg(residuo_log ^ 2)) AS rmse_log, sqrt(avg(residuo_usd ^ 2)) AS rmse_usd, avg(abs(residuo_usd)) AS mae_usd,
       median(abs(residuo_usd)) AS medae_usd, 100 * avg(abs(error_relativo)) AS mape_usd,
       CASE WHEN n < 2 THEN NULL WHEN count(DISTINCT precio_usd) = 1 THEN (rmse_log = 0)::DOUBLE
            ELSE 1 - sum(residuo_log ^ 2) / (n * var_pop(ln(precio_real_usd))) END AS r2
FROM residual_table JOIN finite_offers USING (line_no) GROUP BY GROUPING SETS ((), tipo_propiedad, barrio, ambientes)
