WITH spread AS (SELECT coalesce(stddev_samp(ratio_precio), 0) AS s FROM finite_offers)
SELECT * EXCLUDE (measure), 1 - (SELECT s FROM spread) AS zone_low, 1 + (SELECT s FROM spread) AS zone_high
FROM binned_measures WHERE measure = 'ratio'
