-- uses: reached_leaves, survival_dataset_build
WITH base AS (
    SELECT min(tree_id) FROM model_trees WHERE node_path = '' AND is_leaf
), numbered AS (
    SELECT tree_id, row_number() OVER (ORDER BY tree_id IS DISTINCT FROM (FROM base), tree_id)::INT AS tree_count
    FROM model_trees WHERE node_path = ''
), staged AS (
    SELECT split, tree_count, event_observed, duration_days,
           ln(duration_days) - sum(leaf_value) OVER (PARTITION BY asset_id, as_of_date ORDER BY tree_count) AS z
    FROM survival_dataset_build JOIN reached_leaves USING (asset_id, as_of_date) JOIN numbered USING (tree_id)
), normal AS (
    -- The normal upper tail: a power series in the middle and a continued fraction further out.
    SELECT *, exp(-z * z / 2) / sqrt(2 * pi()) AS density,
           CASE WHEN abs(z) < 2.5
                THEN 0.5 - density * z * list_reduce(range(40, 0, -1)::DOUBLE[], lambda s,
                      k: 1 + s * z * z / (2 * k + 1))
                ELSE abs((z < 0)::INT - density / list_reduce(range(80, 0, -1)::DOUBLE[], lambda s, k: abs(z) + k / s))
           END AS tail
    FROM staged
), losses AS (
    SELECT split, tree_count, count(*) AS row_count,
           avg(-ln(if(event_observed, density / duration_days, tail))) AS mean_loss
    FROM normal GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY split ORDER BY mean_loss, tree_count) = 1 AS is_best FROM losses
