-- What the streaming batch monitor holds once the whole history has arrived.
SELECT code_presentation, count(*) AS learners, count(non_completion) AS labelled, avg(risk_score) AS mean_score,
       avg((risk_score >= 0.5932)::INT) AS flag_rate,
       coalesce(avg((risk_score >= 0.5932)::INT) FILTER (non_completion), 0) AS recall, psi,
       CASE WHEN psi >= 0.25 THEN 'alert' WHEN psi >= 0.1 OR flag_rate < 0.15 OR flag_rate > 0.35 THEN 'warning'
            ELSE 'ok' END AS status
FROM score_history JOIN score_psi USING (code_presentation)
WHERE is_holdout
GROUP BY code_presentation, psi
