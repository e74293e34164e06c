WITH decided AS (SELECT code_presentation AS part, * FROM decisions($rows)),
rates AS (
    SELECT *, positives >= 50 AND (attribute, group_name) != ('imd_band', 'Missing') AS gated FROM group_rates(decided)
)
SELECT part AS code_presentation, decision_rule, attribute, gated_groups,
       if(attribute = 'imd_band', NULL, recall_gap) AS recall_gap,
       if(attribute = 'imd_band', NULL, impact_ratio) AS flag_rate_ratio, p_value
FROM group_differences(rates)
