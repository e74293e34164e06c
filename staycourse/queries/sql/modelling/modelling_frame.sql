SELECT learner_key, code_module, code_presentation,
       COLUMNS(m.* EXCLUDE (learner_key, code_module, code_presentation, label_withdrew_after_30,
                            label_non_completion))::DOUBLE,
       label_withdrew_after_30, label_non_completion,
       coalesce(gender, 'Missing') AS gender, coalesce(age_band, 'Missing') AS age_band,
       coalesce(disability, 'Missing') AS disability, coalesce(imd_band, 'Missing') AS imd_band
FROM publish_model_ready m JOIN publish_audit_attributes USING (learner_key, code_module, code_presentation)
