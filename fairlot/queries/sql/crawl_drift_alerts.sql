WITH with_cards AS (
    SELECT DISTINCT fetch_id, crawl_id, segment, page_no, coalesce(n_new > 0, false) AND NOT coalesce(any_feature, false) AS suspect
    FROM fetch_log WHERE http_status = 200 AND n_cards > 0
), islands AS (
    SELECT *, count(*) FILTER (NOT suspect) OVER (PARTITION BY crawl_id, segment ORDER BY fetch_id) AS island FROM with_cards
)
SELECT fetch_id, crawl_id, segment, page_no, row_number() OVER run AS streak, first(page_no) OVER run AS first_page
FROM islands WHERE suspect
WINDOW run AS (PARTITION BY crawl_id, segment, island ORDER BY fetch_id) QUALIFY streak >= 3
