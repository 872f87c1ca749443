WITH batches AS (
    SELECT 'eval-' || fecha_prediccion AS run_id, count(*) AS n_rows, sqrt(avg(residuo_log ^ 2)) AS batch_rmse_log,
           sqrt(avg(residuo_usd ^ 2)) AS batch_rmse_usd,
           CASE WHEN n_rows < 2 THEN NULL WHEN count(DISTINCT precio_usd) = 1 THEN (batch_rmse_log = 0)::DOUBLE
                ELSE 1 - avg(residuo_log ^ 2) / var_pop(ln(precio_real_usd)) END AS batch_r2
    FROM residual_table JOIN finite_offers USING (line_no) WHERE fecha_prediccion IS NOT NULL GROUP BY fecha_prediccion
)
SELECT run_id, metric, 'seguimiento' AS experiment, n_rows, score
FROM (UNPIVOT batches ON COLUMNS('^batch_') INTO NAME metric VALUE score)
