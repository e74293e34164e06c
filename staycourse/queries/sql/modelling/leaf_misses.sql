-- For every "case_no" and leaf, a bit for each feature on the path whose tests lead the case elsewhere.
WITH tested AS (
    SELECT case_no, feature, value FROM numeric_inputs($rows)
    UNION ALL
    SELECT case_no, feature, if(feature = 'code_module_' || code_module, 1, 0)
    FROM $rows, (SELECT DISTINCT feature FROM model_nodes WHERE starts_with(feature, 'code_module_'))
)
SELECT case_no, leaf_id, leaf_value,
       bit_or(if(coalesce(value < split_value, missing_left) = leads_left, 0, 1 << player_no)) AS misses
FROM tested JOIN leaf_tests USING (feature)
GROUP BY ALL
