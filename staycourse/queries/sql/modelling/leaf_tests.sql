-- For every leaf, each test on the way up to the root: the side that leads to it and that side's share of the cover.
WITH RECURSIVE links AS (
    SELECT p.tree_no, c.node_no AS child_no, p.node_no, p.feature, p.split_value, p.missing_left,
           c.node_no = p.left_no AS leads_left, c.cover / p.cover AS cover_share
    FROM model_nodes p JOIN model_nodes c ON p.tree_no = c.tree_no AND c.node_no IN (p.left_no, p.right_no)
), climbed AS (
    SELECT node_id AS leaf_id, leaf_value, tree_no, node_no AS child_no FROM model_nodes WHERE left_no = -1
    UNION ALL SELECT leaf_id, leaf_value, tree_no, node_no FROM climbed JOIN links USING (tree_no, child_no)
)
SELECT *, (dense_rank() OVER (PARTITION BY leaf_id ORDER BY feature) - 1)::INT AS player_no
FROM climbed JOIN links USING (tree_no, child_no)
