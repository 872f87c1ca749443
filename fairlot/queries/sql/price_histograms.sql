SELECT * FROM binned_measures WHERE measure IN ('precio_usd', 'log_precio_usd')
