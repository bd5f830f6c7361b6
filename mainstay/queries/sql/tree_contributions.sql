-- Shapley values from their definition. A leaf has at most four players; paths with fewer are padded with
-- players that change nothing, so coalitions of 0 or 3 others weigh 1/4 and those of 1 or 2 weigh 1/12.
-- uses: encoded_pipe_years
WITH turns AS (
    SELECT l.tree_id, l.node_path AS leaf, l.leaf_value, s.feature_name, s.threshold,
           right(c.node_path, 1) AS turn, c.cover / s.cover AS share
    FROM model_trees l
    JOIN model_trees c ON c.tree_id = l.tree_id AND c.node_path <> '' AND starts_with(l.node_path, c.node_path)
    JOIN model_trees s ON s.tree_id = l.tree_id AND s.node_path = left(c.node_path, -1)
    WHERE l.is_leaf
), players AS (
    SELECT tree_id, leaf, leaf_value, feature_name, product(share) AS share,
           coalesce(max(threshold) FILTER (turn = 'R'), '-inf') AS low,
           coalesce(min(threshold) FILTER (turn = 'L'), 'inf') AS high,
           1 << (row_number() OVER (PARTITION BY tree_id, leaf ORDER BY feature_name) - 1) AS flag
    FROM turns GROUP BY tree_id, leaf, leaf_value, feature_name
), worth AS (
    SELECT tree_id, leaf, met, coalition,
           leaf_value * product(if(coalition & flag > 0, sign(met & flag), share)) AS value
    FROM (SELECT *, unnest(range(16)) AS coalition FROM (SELECT *, unnest(range(16)) AS met FROM players))
    GROUP BY tree_id, leaf, leaf_value, met, coalition
), shapley AS MATERIALIZED (
    SELECT p.tree_id, p.leaf, absent.met, feature_name,
           sum((present.value - absent.value) / if(bit_count(absent.coalition) IN (0, 3), 4, 12)) AS value
    FROM players p
    JOIN worth absent ON (absent.tree_id, absent.leaf) = (p.tree_id, p.leaf) AND absent.coalition & flag = 0
    JOIN worth present ON (present.tree_id, present.leaf, present.met) = (p.tree_id, p.leaf, absent.met)
        AND present.coalition = absent.coalition + flag
    GROUP BY ALL
), pipes AS MATERIALIZED (
    SELECT asset_id, tree_id, leaf, sum(if(encoded_value >= low AND encoded_value < high, flag, 0))::BIGINT AS met
    FROM encoded_pipe_years JOIN players USING (feature_name) WHERE split IS NULL GROUP BY ALL
), summed AS (
    SELECT asset_id, feature_name, sum(value) AS value FROM pipes JOIN shapley USING (tree_id, leaf, met) GROUP BY ALL
)
SELECT asset_id, feature_name,
       if(source_feature = '',
          (SELECT sum(l.leaf_value * if(l.node_path = '', 1, l.cover / r.cover))
           FROM model_trees l JOIN model_trees r ON r.tree_id = l.tree_id AND r.node_path = '' WHERE l.is_leaf),
          coalesce(value, 0)) AS contribution
FROM encoded_pipe_years LEFT JOIN summed USING (asset_id, feature_name) WHERE split IS NULL
