WITH ${fields},
nodes AS (
    SELECT *, 2 * benign_weight::DOUBLE * attack_weight / (benign_weight + attack_weight) AS gini
    FROM forest_nodes
),
gains AS (
    SELECT parent.tree_no, parent.feature, sum(parent.gini - low.gini - high.gini) AS gain
    FROM nodes AS parent
    JOIN nodes AS low ON low.tree_no = parent.tree_no AND low.node_no = 2 * parent.node_no
    JOIN nodes AS high ON high.tree_no = parent.tree_no AND high.node_no = 2 * parent.node_no + 1
    WHERE parent.threshold IS NOT NULL
      AND parent.feature IN (SELECT feature FROM fields WHERE feature_no < 78)
    GROUP BY ALL
),
shares AS (
    SELECT *, sum(gain) OVER (PARTITION BY tree_no) AS tree_gain FROM gains QUALIFY tree_gain > 0
),
importances AS (
    SELECT feature_no, feature,
           coalesce(sum(gain / tree_gain) / (SELECT count(DISTINCT tree_no) FROM shares), 0)
               AS importance
    FROM fields LEFT JOIN shares USING (feature) WHERE feature_no < 78 GROUP BY feature_no, feature
)
SELECT (row_number() OVER (ORDER BY importance DESC, feature_no))::INT AS place, feature, importance
FROM importances QUALIFY place <= 15
