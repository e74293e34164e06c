SELECT learner_key, code_module, code_presentation, num_of_prev_attempts, studied_credits, date_registration,
       date_registration_missing, n_due_by_30, n_submitted_by_30, n_banked_by_30, submit_rate_by_30, mean_score_by_30,
       COLUMNS('^clicks_'), active_days_0_29, distinct_sites_0_29, first_active_day, no_vle_activity,
       label_withdrew_after_30, label_non_completion
FROM pseudonymous_registrations
WHERE in_population = 1
