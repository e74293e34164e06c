SELECT
    nullif(code_module, '?') IS NULL
        OR nullif(code_presentation, '?') IS NULL AS junk,
    trim(nullif(code_module, '?'), ' ') AS code_module,
    trim(nullif(code_presentation, '?'), ' ') AS code_presentation,
    module_presentation_length
FROM courses
