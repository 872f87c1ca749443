WITH texts AS (
    UNPIVOT (SELECT line_no, coalesce(COLUMNS('precio|expensas|superficie_.*|ambientes|dormitorios|banos|cocheras|antiguedad'), '') FROM raw_listings)
    ON COLUMNS(* EXCLUDE line_no) INTO NAME field VALUE text
), bare AS (
    SELECT line_no, field,
           regexp_replace(replace(replace(regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
                                          '&plus;', ''), '&nbsp;', ''), '[$\n\r ]', '', 'g') AS t
    FROM texts
), figures AS (
    SELECT line_no, field, if(regexp_matches(t, '^[0-9]'), regexp_extract(t, '^[0-9.,]+'), t) AS t FROM bare
), plain AS (
    SELECT line_no, field,
           CASE WHEN contains(t, '.') AND contains(t, ',') THEN replace(replace(t, '.', ''), ',', '.')
                WHEN contains(t, '.') AND list_bool_and([length(p) = 3 FOR p IN string_split(t, '.')[2:]])
                    THEN replace(t, '.', '')
                WHEN contains(t, ',') AND length(string_split(t, ',')[-1]) = 2 THEN replace(t, ',', '.')
                ELSE t END AS t
    FROM figures
), numbers AS (
    SELECT line_no, field, nullif(try_cast(regexp_extract(t, '[0-9]+(\.[0-9]+)?') AS DOUBLE), 'inf'::DOUBLE) AS x FROM plain
)
PIVOT numbers
ON field IN ('precio', 'expensas', 'superficie_cubierta', 'superficie_semicubierta', 'superficie_total',
             'ambientes', 'dormitorios', 'banos', 'cocheras', 'antiguedad')
USING max(x) GROUP BY line_no
