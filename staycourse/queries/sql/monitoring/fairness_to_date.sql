WITH decided AS (
    SELECT * FROM decisions($rows) JOIN (SELECT DISTINCT code_presentation AS part FROM $rows) ON code_presentation <= part
    WHERE decision_rule = 'mitigated'
), rates AS (
    SELECT *, positives >= 100 AND (attribute, group_name) != ('imd_band', 'Missing') AS gated FROM group_rates(decided)
)
SELECT part AS through_presentation, attribute, learners, gated_groups,
       if(attribute = 'imd_band', NULL, recall_gap) AS recall_gap, p_value
FROM group_differences(rates)
