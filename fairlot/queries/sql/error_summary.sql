SELECT count(*) AS n, avg(residuo_log) AS sesgo_log_medio, avg(e) AS sesgo_pct_medio, median(e) AS sesgo_pct_mediana,
       median(abs(e)) AS error_pct_mediana, quantile_cont(abs(e), 0.75) AS error_pct_p75,
       quantile_cont(abs(e), 0.9) AS error_pct_p90, quantile_cont(abs(e), 0.95) AS error_pct_p95, max(abs(e)) AS error_pct_max
FROM (SELECT *, 100 * error_relativo AS e FROM residual_table)
