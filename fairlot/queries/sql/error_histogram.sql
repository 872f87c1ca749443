SELECT * EXCLUDE (measure) FROM binned_measures WHERE measure = 'error'
