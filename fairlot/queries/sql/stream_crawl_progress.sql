SELECT * EXCLUDE (n_fetches) FROM crawl_endings
