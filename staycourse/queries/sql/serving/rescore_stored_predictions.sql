WITH stored AS (
    SELECT DISTINCT explanation_id, model_info.version AS model_version, risk_score AS stored_risk,
           flagged AS stored_flagged, inputs.*
    FROM explanation_log
), asked AS (
    SELECT explanation_id, model_version, stored_risk, stored_flagged, code_module,
           COLUMNS('^(num_|studied_|date_|n_|mean_|clicks_|active_|distinct_|first_)')::DOUBLE,
           (date_registration IS NULL)::DOUBLE AS date_registration_missing,
           n_submitted_by_30 / nullif(n_due_by_30, 0) AS submit_rate_by_30,
           (clicks_0_29 = 0 AND clicks_pre_start = 0)::DOUBLE AS no_vle_activity
    FROM stored
), moves AS (
    SELECT explanation_id, feature AS moved_feature, contribution - effect AS moved_by
    FROM shapley_values(asked) JOIN stored_effects USING (explanation_id, feature)
    QUALIFY row_number() OVER (PARTITION BY explanation_id ORDER BY abs(moved_by) DESC, feature) = 1
)
SELECT explanation_id, model_version, stored_risk, stored_flagged, risk_score AS new_risk, risk_score >= 0.5932 AS new_flagged,
       CASE WHEN new_flagged > stored_flagged THEN 'raised' WHEN new_flagged < stored_flagged THEN 'cleared' ELSE 'same' END
           AS flag_change,
       moved_feature, moved_by
FROM scored(asked) LEFT JOIN moves USING (explanation_id)
