WITH typed_in AS (
    UNPIVOT (SELECT * EXCLUDE (request_id, received_at, file_name) FROM cohort_uploads)
    ON COLUMNS(* EXCLUDE (upload_id)) INTO NAME column_name VALUE text
), warnings AS (
    SELECT upload_id, list(DISTINCT column_name ORDER BY column_name) AS flagged
    FROM typed_in
    WHERE regexp_matches(text, '[^@\s\v]@[^@\s\v]+\.[A-Za-z]{2}') OR regexp_full_match(text, '\+?\d[\d\s\v().-]{8,}\d')
    GROUP BY upload_id
), lines AS (
    SELECT request_id, upload_id, 1 + row_number() OVER (PARTITION BY upload_id ORDER BY request_id) AS line_no, learner_ref
    FROM cohort_uploads
)
SELECT request_id, upload_id, line_no, if(problem IS NULL, 'ranked', 'rejected') AS list_name,
       if(lines.learner_ref != '', lines.learner_ref, 'row ' || line_no) AS learner_ref,
       code_module, risk_score, risk_rank, in_caseload, field_name, problem, coalesce(flagged, []) AS pii_columns
FROM lines
LEFT JOIN rejected_requests USING (request_id, upload_id, line_no)
LEFT JOIN rank_caseload USING (request_id, upload_id)
LEFT JOIN request_features USING (request_id)
LEFT JOIN warnings USING (upload_id)
