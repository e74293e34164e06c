SELECT
    nullif(code_module, '?') IS NULL
        OR nullif(code_presentation, '?') IS NULL
        OR NOT regexp_full_match(coalesce(trim(nullif(date_due, '?'), ' '), ''), '(-?[0-9]{1,9})?') AS junk,
    trim(nullif(code_module, '?'), ' ') AS code_module,
    trim(nullif(code_presentation, '?'), ' ') AS code_presentation,
    id_assessment,
    trim(nullif(assessment_type, '?'), ' ') AS assessment_type,
    try_cast(trim(nullif(date_due, '?'), ' ') AS BIGINT) AS date_due,
    weight
FROM assessments
