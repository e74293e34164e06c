SELECT request_id, upload_id, learner_ref, risk_score,
       row_number() OVER (PARTITION BY upload_id ORDER BY risk_score DESC, request_id) AS risk_rank,
       risk_rank <= ceil(count(*) OVER (PARTITION BY upload_id) / 4) AS in_caseload, segment, top_reasons
FROM segmented(request_features)
JOIN request_decisions USING (request_id)
JOIN request_factors USING (request_id)
JOIN (SELECT request_id, upload_id, learner_ref FROM cohort_uploads) USING (request_id)
