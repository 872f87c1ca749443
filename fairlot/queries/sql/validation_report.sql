WITH rules AS (
    SELECT unnest(['precio_positivo', 'superficie_positiva', 'ambientes_minimos']) AS regla,
           unnest(['prices are above 0', 'surfaces are above 0', 'there is at least one room']) AS descripcion,
           unnest([sum(n_bad_price), sum(n_bad_area), sum(n_bad_rooms)]) AS broken, sum(n_ads) AS total
    FROM stream_daily_quality
)
SELECT regla, descripcion, coalesce(broken, 0)::BIGINT AS registros_invalidos, coalesce(total, 0)::BIGINT AS n_rows,
       coalesce(round_even(10000 * broken / total, 0) / 100, 0) AS porcentaje
FROM rules
