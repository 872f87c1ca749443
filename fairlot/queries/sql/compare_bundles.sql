WITH ads AS (
    SELECT line_no, precio_usd, ln(precio_usd) AS real_log FROM finite_archive WHERE precio_usd >= 1000
), predictions AS (
    SELECT 'bundle_' || bundle_no AS model, precio_usd, real_log, pred_log
    FROM ads JOIN model_predictions ON source = 'archive' AND subject = line_no
    UNION ALL
    SELECT 'baseline', precio_usd, real_log, median(real_log) OVER () FROM ads
), errors AS (
    SELECT model, count(*) AS n, sqrt(avg((pred_log - real_log) ^ 2)) AS rmse_log,
           sqrt(avg((exp(pred_log) - precio_usd) ^ 2)) AS rmse_usd,
           100 * avg(abs(exp(pred_log) / precio_usd - 1)) AS mape_usd, 1 - rmse_log ^ 2 / var_pop(real_log) AS r2
    FROM predictions GROUP BY model
)
SELECT *, 100 * (1 - rmse_log / (SELECT nullif(rmse_log, 0) FROM errors WHERE model = 'baseline')) AS improvement_pct,
       1 + (SELECT count(*) FROM errors other WHERE other.rmse_log < own.rmse_log - 1e-9) AS rank_no
FROM errors own
