WITH planned AS (
    SELECT *, unnest(range(1, 101)) AS page_no
    FROM crawl_plan ANTI JOIN (SELECT * FROM crawl_endings WHERE complete) USING (crawl_id, segment)
)
SELECT crawl_id, segment, page_no,
       concat('https://avisos.example/inmuebles/', nullif(tipo_slug, '') || '-en-', 'venta/capital-federal',
              '/' || nullif(barrio_slug, ''), '?pagina-' || nullif(page_no, 1)) AS url,
       count(DISTINCT fetch_id) AS n_tries
FROM planned LEFT JOIN fetch_log USING (crawl_id, segment, page_no)
GROUP BY ALL HAVING count(*) FILTER (http_status = 200) = 0
