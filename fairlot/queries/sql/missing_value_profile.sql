WITH cells AS (
    SELECT 'raw' AS stage, * FROM (
        UNPIVOT (SELECT {'text': COLUMNS(* EXCLUDE line_no)::VARCHAR, 'kind': typeof(COLUMNS(* EXCLUDE line_no))} FROM raw_listings)
        ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'curated', * FROM (
        UNPIVOT (SELECT {'text': COLUMNS(* EXCLUDE line_no)::VARCHAR, 'kind': typeof(COLUMNS(* EXCLUDE line_no))} FROM curate_listings)
        ON COLUMNS(*) INTO NAME column_name VALUE cell)
), counts AS (
    SELECT stage, column_name,
           CASE cell.kind WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                ELSE 'timestamp' END AS data_type,
           count(*) AS n_rows, count(*) FILTER (coalesce(cell.text, '') = '') AS n_missing
    FROM cells GROUP BY ALL
)
SELECT *, round_even(10000 * n_missing / n_rows, 0) / 100 AS missing_pct FROM counts
