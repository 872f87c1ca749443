SELECT * FROM opportunities
UNION ALL BY NAME
SELECT * EXCLUDE (line_no) FROM raw_opportunities WHERE line_no IN (SELECT line_no FROM unprocessed_listings)
