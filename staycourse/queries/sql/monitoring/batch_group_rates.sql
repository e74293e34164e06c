WITH decided AS (SELECT code_presentation AS part, * FROM decisions(holdout_outcomes)),
rates AS (
    SELECT *, positives >= 50 AND (attribute, group_name) != ('imd_band', 'Missing') AS gated FROM group_rates(decided)
), extremes AS (
    SELECT part, decision_rule, attribute, min(recall) AS lowest, max(recall) AS highest FROM rates WHERE gated GROUP BY ALL
)
SELECT part AS code_presentation, decision_rule, attribute, group_name, learners, positives, selection_rate AS flag_rate,
       recall, gated, gated AND recall = lowest AND lowest < highest AS least_reached
FROM rates LEFT JOIN extremes USING (part, decision_rule, attribute)
