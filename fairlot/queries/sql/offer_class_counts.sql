SELECT by_zone.clasificacion AS zone_class, by_threshold.clasificacion AS threshold_class, count(*) AS n
FROM rank_offers by_zone JOIN classify_by_difference by_threshold USING (line_no) GROUP BY ALL
