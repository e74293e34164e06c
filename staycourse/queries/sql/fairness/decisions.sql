-- Scored rows once per decision rule and protected attribute.
WITH ruled AS (
    SELECT *, risk_score >= CASE WHEN decision_rule = 'single' THEN 0.5932 WHEN gender = 'F' THEN 0.5462
                                 WHEN gender = 'M' THEN 0.6329 ELSE 0.5932 END AS flagged
    FROM $rows, (VALUES ('single'), ('mitigated')) rules(decision_rule)
)
SELECT * FROM per_attribute(ruled)
