WITH members AS (
    SELECT request_id, feature,
           if(feature IN ('date_registration', 'mean_score_by_30'), coalesce(value::VARCHAR, 'null'), value::BIGINT::VARCHAR)
               AS text
    FROM numeric_inputs(request_features)
    WHERE feature NOT IN ('date_registration_missing', 'submit_rate_by_30', 'no_vle_activity')
    UNION ALL SELECT request_id, 'code_module', '"' || code_module || '"' FROM request_features
)
SELECT request_id, sha256('{' || string_agg('"' || feature || '": ' || text, ', ' ORDER BY feature) || '}') AS request_sha256,
       count(*) OVER (PARTITION BY request_sha256) AS equal_requests
FROM members
GROUP BY request_id
