WITH stages AS (
    SELECT 'loaded' AS stage, * FROM opportunities
    UNION ALL BY NAME
    SELECT unnest(['upserted', 'repeated']) AS stage, * FROM upsert_opportunities
)
SELECT stage, modelo_version, clasificacion, count(*) AS n_ads,
       avg(precio_usd) FILTER (isfinite(precio_usd)) AS mean_precio_usd, max(actualizado_en) AS last_written
FROM stages GROUP BY ALL
