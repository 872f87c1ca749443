WITH coded AS (
    SELECT precio_usd,
           coalesce(list_position((SELECT barrio_orden FROM champion_bundle), barrio), 0) - 1 AS barrio,
           coalesce(list_position((SELECT tipo_propiedad_orden FROM champion_bundle), tipo_propiedad), 0) - 1 AS tipo_propiedad
    FROM finite_archive WHERE precio_usd >= 1000
), levels AS (
    SELECT column_name, code, count(*) AS n, median(precio_usd) AS median_usd
    FROM (UNPIVOT coded ON barrio, tipo_propiedad INTO NAME column_name VALUE code) GROUP BY ALL
), compared AS (
    SELECT *, (SELECT arg_max(median_usd, code) FROM levels below
               WHERE below.column_name = own.column_name AND below.code >= 0 AND below.code < own.code) AS previous_median_usd
    FROM levels own
)
SELECT *, coalesce(median_usd < previous_median_usd, false) AS falls,
       NOT bool_or(falls) OVER (PARTITION BY column_name) AS monotone
FROM compared
