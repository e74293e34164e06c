SELECT
    nullif(code_module, '?') IS NULL
        OR nullif(code_presentation, '?') IS NULL AS junk,
    trim(nullif(code_module, '?'), ' ') AS code_module,
    trim(nullif(code_presentation, '?'), ' ') AS code_presentation,
    id_student,
    trim(nullif(gender, '?'), ' ') AS gender,
    trim(nullif(region, '?'), ' ') AS region,
    trim(nullif(highest_education, '?'), ' ') AS highest_education,
    trim(nullif(imd_band, '?'), ' ') AS imd_band,
    trim(nullif(age_band, '?'), ' ') AS age_band,
    num_of_prev_attempts,
    studied_credits,
    trim(nullif(disability, '?'), ' ') AS disability,
    trim(nullif(final_result, '?'), ' ') AS final_result
FROM student_info
