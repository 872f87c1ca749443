WITH written AS (
    SELECT o.id, titulo, link, barrio, tipo_propiedad, precio_usd, precio_predicho_usd, o.ratio_precio, diferencia_usd,
           diferencia_porcentual, clasificacion, 'boosted-2025-12-29' AS modelo_version, fecha_prediccion,
           TIMESTAMPTZ '2026-09-01 11:00:00+00' AS actualizado_en
    FROM finite_offers o JOIN classify_by_difference USING (line_no) WHERE o.id <> ''
    QUALIFY line_no = max(line_no) OVER (PARTITION BY o.id)
)
SELECT * FROM written UNION ALL BY NAME SELECT * FROM opportunities ANTI JOIN written USING (id)
