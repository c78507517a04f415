-- Needs "fields" and "scorable(id, features)".
splits AS (
    SELECT tree_no, node_no, feature_no, threshold
    FROM forest_nodes AS parent JOIN fields USING (feature)
    WHERE feature_no < 78 AND threshold IS NOT NULL
      AND (SELECT count(*) FROM forest_nodes AS child
           WHERE child.tree_no = parent.tree_no AND child.node_no // 2 = parent.node_no) = 2
),
scorable_values AS (
    SELECT id, unnest(features) AS value, unnest(range(78)) AS feature_no FROM scorable
),
walk(id, tree_no, node_no) AS (
    SELECT id, tree_no, node_no FROM scorable JOIN forest_nodes ON node_no = 1
    UNION ALL
    SELECT id, tree_no, 2 * node_no + (value > threshold)::BIGINT
    FROM walk JOIN splits USING (tree_no, node_no) JOIN scorable_values USING (id, feature_no)
),
votes AS (
    SELECT id, tree_no, attack_weight / (benign_weight + attack_weight) AS vote
    FROM (SELECT id, tree_no, max(node_no) AS node_no FROM walk GROUP BY ALL)
    JOIN forest_nodes USING (tree_no, node_no)
)
