-- Three successive pages are the first rows after the cursor, cut into three.
WITH asked AS (
    SELECT *, unnest([
        {'reader': 'top', 'size': 50, 'fits': true},
        {'reader': 'deep', 'size': 100, 'fits': pct IS NULL OR pct < 0 OR pct = 0 AND id > '11002000'},
        {'reader': 'tail', 'size': 50, 'fits': pct IS NULL OR pct < -40 OR pct = -40 AND id > ''},
        {'reader': 'unpriced', 'size': 20, 'fits': pct IS NULL AND id > '11'},
        {'reader': 'bad_area', 'size': 10, 'fits': (pct IS NULL OR pct < -20 OR pct = -20 AND id > '')
                                                   AND clasificacion = 'mala_compra' AND barrio = 'Brumales'}
    ], recursive := true)
    FROM (SELECT *, nullif(diferencia_porcentual, 'nan'::DOUBLE) AS pct FROM opportunities)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY reader ORDER BY pct DESC NULLS LAST, id) - 1 AS place
    FROM asked WHERE fits
)
SELECT reader, (place // size + 1)::INT AS page_no, (place % size + 1)::INT AS row_no,
       * EXCLUDE (reader, size, fits, pct, place)
FROM placed WHERE place < 3 * size
