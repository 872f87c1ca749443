SELECT id, fresh.precio_usd, fresh.precio_predicho_usd, fresh.diferencia_porcentual, fresh.clasificacion, fresh.modelo_version,
       kept.clasificacion AS old_clasificacion, kept.modelo_version AS old_modelo_version,
       fresh.clasificacion IS DISTINCT FROM kept.clasificacion AS changed
FROM raw_opportunities fresh JOIN opportunities kept USING (id) WHERE id <> ''
QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
