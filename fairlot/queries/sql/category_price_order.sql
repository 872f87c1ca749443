SELECT column_name, category, count(*) AS n, median(precio_usd) AS median_usd,
       row_number() OVER (PARTITION BY column_name ORDER BY median_usd, category) - 1 AS code
FROM (UNPIVOT (SELECT * FROM finite_archive WHERE precio_usd >= 1000) ON barrio, tipo_propiedad INTO NAME column_name VALUE category)
GROUP BY column_name, category
