SELECT * EXCLUDE (last_fetch_id) FROM crawl_endings
