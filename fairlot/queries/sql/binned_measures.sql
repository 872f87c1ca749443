WITH measured AS (
    SELECT 'error' AS measure, 60 AS bins, 100 * error_relativo AS x FROM residual_table
    UNION ALL SELECT 'ratio', 25, ratio_precio FROM finite_offers
    UNION ALL SELECT 'precio_usd', 60, precio_usd FROM finite_archive
    UNION ALL SELECT 'log_precio_usd', 60, ln(precio_usd) FROM finite_archive WHERE precio_usd > 0
), spans AS (
    SELECT measure, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM measured WHERE x IS NOT NULL GROUP BY measure, bins
), placed AS (
    SELECT measure, x, least(bins, 1 + floor(bins * (x - low) / (high - low)))::BIGINT AS bin_no
    FROM measured JOIN spans USING (measure, bins) WHERE x IS NOT NULL
)
SELECT measure, bin_no, low + (bin_no - 1) * (high - low) / bins AS lower_edge, low + bin_no * (high - low) / bins AS upper_edge,
       count(x) AS n
FROM (SELECT *, unnest(range(1, bins + 1)) AS bin_no FROM spans) LEFT JOIN placed USING (measure, bin_no) GROUP BY ALL
