WITH with_edges AS (
    SELECT *, list_sort(list_distinct(quantile_cont(precio_real_usd, [0, 0.2, 0.4, 0.6, 0.8, 1]) OVER ())) AS edges,
           greatest(1, len([edge FOR edge IN edges IF edge < precio_real_usd])) AS slot
    FROM residual_table
)
SELECT row_number() OVER (ORDER BY slot) AS band, edges[slot] AS lower_usd, coalesce(edges[slot + 1], edges[slot]) AS upper_usd,
       count(*) AS n, min(precio_real_usd) AS precio_min_usd, avg(precio_real_usd) AS precio_medio_usd,
       max(precio_real_usd) AS precio_max_usd, avg(residuo_log) AS sesgo_log, 100 * (exp(sesgo_log) - 1) AS sesgo_pct,
       sqrt(avg(residuo_log ^ 2)) AS rmse_log, sesgo_pct > 0 AS overestimates
FROM with_edges GROUP BY slot, edges
