SELECT * FROM upsert_opportunities
