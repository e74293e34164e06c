SELECT learner_key, code_module, code_presentation, feature, contribution,
       (SELECT sum(leaf.leaf_value * leaf.cover / root.cover)
        FROM model_nodes leaf JOIN model_nodes root USING (tree_no)
        WHERE leaf.left_no = -1 AND root.node_no = 0) AS base_value
FROM shapley_values(modelling_frame)
