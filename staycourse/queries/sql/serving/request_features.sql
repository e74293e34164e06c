WITH parsed AS (
    SELECT request_id, upper(trim(code_module, ' ')) AS code_module,
           try_cast(COLUMNS('^(num_|studied_|date_|n_|mean_|clicks_|active_|distinct_|first_)') AS DOUBLE)
    FROM cohort_uploads ANTI JOIN rejected_requests USING (request_id)
)
SELECT request_id, code_module, num_of_prev_attempts, studied_credits, date_registration,
       (date_registration IS NULL)::DOUBLE AS date_registration_missing, n_due_by_30, n_submitted_by_30,
       coalesce(n_banked_by_30, 0) AS n_banked_by_30, n_submitted_by_30 / nullif(n_due_by_30, 0) AS submit_rate_by_30,
       mean_score_by_30, COLUMNS('^clicks_'), active_days_0_29, distinct_sites_0_29, first_active_day,
       (clicks_0_29 = 0 AND clicks_pre_start = 0)::DOUBLE AS no_vle_activity
FROM parsed
