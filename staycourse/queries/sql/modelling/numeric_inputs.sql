SELECT * FROM $rows UNPIVOT INCLUDE NULLS (value FOR feature IN (
    num_of_prev_attempts, studied_credits, date_registration, date_registration_missing, n_due_by_30, n_submitted_by_30,
    n_banked_by_30, submit_rate_by_30, mean_score_by_30, clicks_pre_start, clicks_0_29, clicks_wk1, clicks_wk2,
    clicks_wk3, clicks_wk4, active_days_0_29, distinct_sites_0_29, first_active_day, no_vle_activity))
