-- What the explanation store says about every request once all have arrived.
SELECT request_id, 'stored' AS outcome, NULL AS problem, round(risk_score, 6) AS risk_score, threshold, flagged
FROM request_decisions
UNION ALL
SELECT request_id, 'rejected', problem, NULL, NULL, NULL FROM rejected_requests
