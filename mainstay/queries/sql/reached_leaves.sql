-- The leaf that each pipe-year reaches in each saved tree.
-- uses: encoded_pipe_years
WITH RECURSIVE walk (asset_id, as_of_date, tree_id, node_path) AS (
    SELECT asset_id, as_of_date, unnest((SELECT list(DISTINCT tree_id) FROM model_trees)), ''
    FROM encoded_pipe_years WHERE source_feature = ''
    UNION ALL
    SELECT asset_id, as_of_date, tree_id, node_path || if(encoded_value < threshold, 'L', 'R')
    FROM walk JOIN model_trees USING (tree_id, node_path)
    JOIN encoded_pipe_years USING (asset_id, as_of_date, feature_name) WHERE NOT is_leaf
)
SELECT asset_id, as_of_date, tree_id, leaf_value FROM walk JOIN model_trees USING (tree_id, node_path) WHERE is_leaf
