SELECT fecha_prediccion, count(*) AS n_ads, count(precio_predicho_usd) AS n_predicted,
       median(precio_predicho_usd) AS median_prediction_usd, coalesce(stddev_samp(ratio_precio), 0) AS ratio_std,
       count(*) FILTER (clasificacion = 'buena_compra') AS n_good, count(*) FILTER (clasificacion = 'mala_compra') AS n_bad,
       n_ads - n_good - n_bad AS n_unclassified
FROM stream_rank_offers GROUP BY fecha_prediccion
