WITH due AS (SELECT *, (learner_key, code_module, code_presentation) AS key FROM scored_frame WHERE n_due_by_30 > 0),
picked AS (
    SELECT 'flagged' AS case_name, count(*) OVER () AS pool_size, * FROM due
    WHERE positive AND clicks_0_29 > 0 AND risk_score >= 0.5932
    QUALIFY row_number() OVER (ORDER BY risk_score DESC, key) = pool_size // 4 + 1
    UNION ALL
    SELECT 'borderline', count(*) OVER (), * FROM due WHERE abs(risk_score - 0.5932) < 0.03
    QUALIFY row_number() OVER (ORDER BY key) = 1
    UNION ALL
    SELECT 'missed', count(*) OVER () AS pool_size, * FROM due WHERE positive AND risk_score < 0.6 * 0.5932
    QUALIFY row_number() OVER (ORDER BY risk_score, key) = pool_size // 2 + 1
)
SELECT case_name, pool_size, learner_key, code_module, code_presentation, risk_score, label_non_completion,
       CASE WHEN risk_score >= 0.5932 THEN 'flagged' WHEN risk_score >= 0.5632 THEN 'just below' ELSE 'not flagged' END
           AS side
FROM picked
