WITH counts AS (
    SELECT column_name, category, count(*) AS n
    FROM listing_archive UNPIVOT INCLUDE NULLS (category FOR column_name IN (tipo_propiedad, moneda, barrio))
    WHERE column_name <> 'barrio' OR category IS NOT NULL GROUP BY ALL
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category NULLS LAST) AS rank_no,
       category, n, count(category) OVER (PARTITION BY column_name) AS n_categories
FROM counts QUALIFY column_name <> 'barrio' OR rank_no <= 20
