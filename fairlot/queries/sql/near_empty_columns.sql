WITH counts AS (
    UNPIVOT (SELECT count(*) AS total, count(*) - count(nullif(COLUMNS(* EXCLUDE line_no)::VARCHAR, '')) FROM finite_archive)
    ON COLUMNS(* EXCLUDE total) INTO NAME column_name VALUE n_missing
)
SELECT column_name, n_missing, 100 * n_missing / greatest(total, 1) AS missing_pct,
       row_number() OVER (ORDER BY n_missing DESC, column_name) AS rank_no,
       missing_pct >= 97 AS near_empty, n_missing = 0 OR n_missing = total AS flag_constant
FROM counts
