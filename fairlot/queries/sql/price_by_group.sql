WITH levels AS (
    SELECT dimension, category, count(*) AS n, avg(precio_usd) AS mean_usd, median(precio_usd) AS median_usd,
           (SELECT median(precio_usd) FROM finite_archive) AS overall_median_usd
    FROM finite_archive UNPIVOT (category FOR dimension IN (barrio, tipo_propiedad))
    WHERE precio_usd IS NOT NULL GROUP BY dimension, category
)
SELECT *, median_usd / nullif(overall_median_usd, 0) AS relative_level,
       row_number() OVER (PARTITION BY dimension ORDER BY median_usd DESC, category) AS rank_no
FROM levels
