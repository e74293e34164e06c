SELECT r.*, gender, region, highest_education, imd_band, age_band, num_of_prev_attempts, studied_credits, disability,
       final_result, n_due_by_30, n_submitted_by_30, n_banked_by_30, submit_rate_by_30, mean_score_by_30,
       coalesce(COLUMNS('^clicks_|^active_days|^distinct_sites'), 0),
       coalesce(first_active_day, -1) AS first_active_day,
       (w.id_student IS NULL)::INT AS no_vle_activity,
       (date_registration IS NULL)::INT AS date_registration_missing,
       if(date_unregistration <= 30, 1, 0) AS left_by_day_30,
       if(date_unregistration > 30, 1, 0) AS label_withdrew_after_30,
       if(final_result IN ('Withdrawn', 'Fail'), 1, 0) AS label_non_completion,
       (reason IS NOT NULL)::INT AS label_conflict,
       (left_by_day_30 + label_conflict = 0)::INT AS in_population
FROM cleaned_student_registration r
LEFT JOIN cleaned_student_info USING (code_module, code_presentation, id_student)
LEFT JOIN assessment_features USING (code_module, code_presentation, id_student)
LEFT JOIN aggregate_early_window w USING (code_module, code_presentation, id_student)
LEFT JOIN label_conflicts USING (code_module, code_presentation, id_student)
