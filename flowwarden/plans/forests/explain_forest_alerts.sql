WITH RECURSIVE ${fields}, ${examples},
scorable AS (SELECT record_id AS id, features FROM examples WHERE complete),
${votes},
alerts AS (
    SELECT id, avg(vote) AS attack_probability, count(*) AS trees
    FROM votes GROUP BY id HAVING round(avg(vote), 9) > 0.5
),
shares AS (
    SELECT tree_no, node_no, attack_weight / (benign_weight + attack_weight) AS share
    FROM forest_nodes
),
steps AS (
    SELECT child.tree_no, child.node_no, feature_no, child.share - parent.share AS credit
    FROM splits JOIN shares AS parent USING (tree_no, node_no)
    JOIN shares AS child ON child.tree_no = parent.tree_no AND child.node_no // 2 = parent.node_no
),
credits AS (
    SELECT id, feature_no, sum(credit) AS credit
    FROM walk JOIN steps USING (tree_no, node_no) GROUP BY ALL
),
contributions AS (
    SELECT *, coalesce(credit, 0) / trees AS contribution
    FROM alerts JOIN scorable_values USING (id) JOIN fields USING (feature_no)
    LEFT JOIN credits USING (id, feature_no)
)
SELECT id AS record_id,
       row_number() OVER (PARTITION BY id ORDER BY round(contribution, 9) DESC, feature_no)::INT
           AS place,
       feature, value AS feature_value, contribution,
       (SELECT avg(share) FROM shares WHERE node_no = 1) AS base_probability, attack_probability
FROM contributions QUALIFY place <= 3
