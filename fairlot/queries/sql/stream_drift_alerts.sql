SELECT * FROM crawl_drift_alerts
