SELECT id, line_no, count(*) OVER (PARTITION BY id) AS n_lines, link, barrio, precio, moneda, fecha_scrape
FROM raw_listings WHERE id <> '' AND id NOT IN (SELECT id FROM opportunities)
QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
