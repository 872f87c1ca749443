WITH crawls AS (SELECT DISTINCT crawl_id FROM fetch_log)
SELECT crawl_id, unnest((SELECT list(s) FROM crawl_segments s), recursive := true) FROM crawls
