WITH segments AS (
    SELECT crawl_id, segment, count(*) AS n_fetches, max(fetch_id) AS last_fetch_id,
           last(http_status ORDER BY fetch_id) AS status, last(page_no ORDER BY fetch_id) AS page,
           list(coalesce(n_cards, 0) ORDER BY fetch_id) FILTER (http_status = 200) AS cards,
           coalesce(max(page_no) FILTER (http_status = 200 AND n_cards > 0), 0) AS last_good_page
    FROM (SELECT DISTINCT * FROM fetch_log) GROUP BY ALL
)
SELECT crawl_id, segment,
       CASE WHEN status = 404 THEN 'not_found' WHEN status = 202 AND page >= 100 THEN 'page_cap'
            WHEN status = 202 THEN 'blocked' WHEN status = 200 AND cards[-1] <= 0 AND cards[-2] <= 0 THEN 'empty_pages'
            WHEN status = 200 OR status IS NULL THEN 'interrupted' ELSE 'failed' END AS ending,
       ending IN ('not_found', 'page_cap', 'empty_pages') AS complete, last_good_page,
       if(complete, NULL, last_good_page + 1) AS resume_page, n_fetches, last_fetch_id
FROM segments
