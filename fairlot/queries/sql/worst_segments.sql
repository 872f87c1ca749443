WITH largest AS (
    SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY n DESC, category NULLS LAST) AS size_rank,
           category, n, rmse_usd
    FROM grouped_errors WHERE dimension IN ('barrio', 'tipo_propiedad') QUALIFY size_rank <= 15
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY rmse_usd, size_rank) AS error_rank FROM largest
