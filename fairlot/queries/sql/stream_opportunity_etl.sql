SELECT * FROM opportunity_etl
