SELECT column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM finite_archive UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    precio_usd, expensas_usd, superficie_cubierta, superficie_semicubierta, superficie_total,
    ambientes, dormitorios, banos, cocheras, antiguedad))
GROUP BY ALL
