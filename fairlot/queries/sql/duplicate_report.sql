WITH ads AS (SELECT nullif(COLUMNS(* EXCLUDE (line_no, fecha_scrape)), '') FROM raw_listings)
SELECT count(*) AS n_rows, count(*) - count(id) AS missing_ids, count(DISTINCT id) AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id FROM ads)) AS duplicate_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ads)) AS duplicate_rows
FROM ads
