WITH overall AS (
    SELECT *, row_number() OVER (ORDER BY nullif(diferencia_porcentual, 'nan'::DOUBLE) DESC NULLS LAST, id) AS rank_no
    FROM opportunities
)
SELECT id, clasificacion, barrio, diferencia_porcentual, rank_no, (rank_no + 49) // 50 AS page_no,
       if(clasificacion IS NULL, NULL, row_number() OVER (PARTITION BY clasificacion ORDER BY rank_no)) AS class_rank_no,
       (class_rank_no + 49) // 50 AS class_page_no,
       if(barrio IS NULL, NULL, row_number() OVER (PARTITION BY barrio ORDER BY rank_no)) AS area_rank_no,
       (area_rank_no + 49) // 50 AS area_page_no
FROM overall
