-- What score_requests returns, apart from its factors and its random ids.
SELECT request_id, risk_score, (CASE sex WHEN 'F' THEN 0.5462 WHEN 'M' THEN 0.6329 ELSE 0.5932 END)::DOUBLE AS threshold,
       if(sex IN ('F', 'M'), 'by_sex', 'single') AS decision_rule, risk_score >= threshold AS flagged
FROM scored(request_features) JOIN (SELECT request_id, sex FROM cohort_uploads) USING (request_id)
