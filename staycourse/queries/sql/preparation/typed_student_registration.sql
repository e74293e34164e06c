SELECT
    nullif(code_module, '?') IS NULL
        OR nullif(code_presentation, '?') IS NULL
        OR NOT regexp_full_match(coalesce(trim(nullif(date_registration, '?'), ' '), ''), '(-?[0-9]{1,9})?')
        OR NOT regexp_full_match(coalesce(trim(nullif(date_unregistration, '?'), ' '), ''), '(-?[0-9]{1,9})?') AS junk,
    trim(nullif(code_module, '?'), ' ') AS code_module,
    trim(nullif(code_presentation, '?'), ' ') AS code_presentation,
    id_student,
    try_cast(trim(nullif(date_registration, '?'), ' ') AS BIGINT) AS date_registration,
    try_cast(trim(nullif(date_unregistration, '?'), ' ') AS BIGINT) AS date_unregistration
FROM student_registration
