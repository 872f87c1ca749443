WITH RECURSIVE tree_nodes AS (
    SELECT bundle_no, unnest(nodes, recursive := true) FROM model_bundles
), walk AS (
    SELECT source, subject, bundle_no, feature_values, tree_no, node_no
    FROM model_inputs JOIN tree_nodes USING (bundle_no) WHERE node_no = 0
    UNION ALL
    SELECT source, subject, bundle_no, feature_values, tree_no,
           if(feature_values[feature_no + 1] < threshold, below_node, other_node)
    FROM walk JOIN tree_nodes USING (bundle_no, tree_no, node_no) WHERE leaf IS NULL
), totals AS (
    SELECT source, subject, bundle_no, sum(leaf) AS total
    FROM walk JOIN tree_nodes USING (bundle_no, tree_no, node_no) GROUP BY ALL
)
SELECT source, subject, bundle_no, base_score + total AS pred_log FROM totals JOIN model_bundles USING (bundle_no)
