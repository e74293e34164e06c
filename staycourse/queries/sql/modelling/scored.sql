WITH cases AS MATERIALIZED (SELECT *, row_number() OVER () AS case_no FROM $rows),
reached AS (SELECT case_no, sum(leaf_value) AS total FROM leaf_misses(cases) WHERE misses = 0 GROUP BY case_no),
stumps AS (SELECT coalesce(sum(leaf_value), 0) AS constant FROM model_nodes WHERE node_no = 0 AND left_no = -1)
SELECT cases.* EXCLUDE (case_no), coalesce(total, 0) + constant AS margin, 1 / (1 + exp(-margin)) AS risk_score
FROM cases LEFT JOIN reached USING (case_no), stumps
