WITH pages_read AS (
    SELECT DISTINCT fetch_id, crawl_id, segment, page_no, coalesce(n_cards, 0) AS n_cards, coalesce(n_new, 0) AS n_new
    FROM fetch_log WHERE http_status = 200
)
SELECT *, (sum(n_cards) OVER in_segment)::BIGINT AS cards_so_far, (sum(n_new) OVER in_segment)::BIGINT AS new_so_far,
       (sum(n_new) OVER (PARTITION BY crawl_id ORDER BY fetch_id))::BIGINT AS crawl_new_so_far
FROM pages_read WINDOW in_segment AS (PARTITION BY crawl_id, segment ORDER BY fetch_id)
