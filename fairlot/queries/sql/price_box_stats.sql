WITH grouped AS (
    SELECT 'tipo_propiedad' AS dimension, tipo_propiedad AS category, NULL::DOUBLE AS amount, precio_usd FROM finite_archive
    UNION ALL SELECT 'ambientes', NULL, ambientes, precio_usd FROM finite_archive
    UNION ALL SELECT 'dormitorios', NULL, dormitorios, precio_usd FROM finite_archive
), boxed AS (
    SELECT *, quantile_cont(precio_usd, 0.25) OVER box AS q1, median(precio_usd) OVER box AS q2,
           quantile_cont(precio_usd, 0.75) OVER box AS q3,
           precio_usd BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM grouped WHERE precio_usd IS NOT NULL AND (category IS NOT NULL OR amount IS NOT NULL)
    WINDOW box AS (PARTITION BY dimension, category, amount)
)
SELECT dimension, category, amount, count(*) AS n, q1, q2, q3, min(precio_usd) FILTER (inside) AS whisker_low,
       max(precio_usd) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM boxed GROUP BY ALL
