WITH asked AS (
    SELECT *, unnest([
        {'request': 'default', 'fits': true, 'size': 50, 'skipped': 0},
        {'request': 'good', 'fits': clasificacion = 'buena_compra', 'size': 100, 'skipped': 0},
        {'request': 'area', 'fits': barrio = 'Brumales', 'size': 50, 'skipped': 10},
        {'request': 'bad_area', 'fits': clasificacion = 'mala_compra' AND barrio = 'Brumales', 'size': 50, 'skipped': 0},
        {'request': 'deep', 'fits': true, 'size': 100, 'skipped': 200}], recursive := true)
    FROM opportunities
)
SELECT request,
       row_number() OVER (PARTITION BY request ORDER BY nullif(diferencia_porcentual, 'nan'::DOUBLE) DESC NULLS LAST, id) AS rank_no,
       * EXCLUDE (request, fits, size, skipped)
FROM asked WHERE fits QUALIFY rank_no > skipped AND rank_no <= skipped + size
