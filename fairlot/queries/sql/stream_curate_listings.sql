SELECT * FROM curate_listings
