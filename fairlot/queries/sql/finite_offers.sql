WITH cleaned AS (
    SELECT * REPLACE (if(isfinite(precio_usd), precio_usd, NULL) AS precio_usd, if(isfinite(ambientes), ambientes, NULL) AS ambientes,
                      if(isfinite(precio_predicho_usd), precio_predicho_usd, NULL) AS precio_predicho_usd)
    FROM scored_listings
)
SELECT *, precio_predicho_usd / nullif(precio_usd, 0) AS ratio_precio FROM cleaned
