WITH listed AS (
    SELECT bundle_no, unnest(features) AS feature, generate_subscripts(features, 1) - 1 AS feature_no FROM model_bundles
), gains AS (
    SELECT bundle_no, feature, count(node_no) AS n_splits, coalesce(avg(gain), 0) AS mean_gain
    FROM listed LEFT JOIN (SELECT bundle_no, unnest(nodes, recursive := true) FROM model_bundles) USING (bundle_no, feature_no)
    GROUP BY ALL
)
SELECT *, coalesce(mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY bundle_no), 0), 0) AS importance,
       row_number() OVER (PARTITION BY bundle_no ORDER BY mean_gain DESC, feature) AS rank_no
FROM gains
