WITH fences AS (
    SELECT count(precio_usd) AS n, quantile_cont(precio_usd, 0.25) AS q1, quantile_cont(precio_usd, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM finite_archive
), counted AS (
    SELECT *, (SELECT count(*) FROM finite_archive WHERE precio_usd < lower_fence OR precio_usd > upper_fence) AS n_outliers
    FROM fences
)
SELECT *, n_outliers / (SELECT nullif(count(*), 0) FROM finite_archive) AS outlier_share,
       (SELECT count(*) FROM finite_archive WHERE precio_usd <= 0) AS n_not_positive
FROM counted
