WITH runs AS (
    SELECT code_module, code_presentation,
           make_date(code_presentation[:4]::INT, if(code_presentation[5] = 'B', 2, 10), 1)
               + module_presentation_length::INT + INTERVAL 12 MONTH < DATE '2026-10-15' AS expired
    FROM cleaned_courses WHERE regexp_full_match(code_presentation, '[0-9]{4}[BJ]')
), raw(table_name, module, presentation) AS (
    SELECT 'courses', code_module, code_presentation FROM courses
    UNION ALL SELECT 'assessments', code_module, code_presentation FROM assessments
    UNION ALL SELECT 'vle_sites', code_module, code_presentation FROM vle_sites
    UNION ALL SELECT 'student_info', code_module, code_presentation FROM student_info
    UNION ALL SELECT 'student_registration', code_module, code_presentation FROM student_registration
    UNION ALL SELECT 'student_vle', code_module, code_presentation FROM student_vle
    UNION ALL SELECT 'student_assessment', code_module, code_presentation
              FROM student_assessment LEFT JOIN cleaned_assessments USING (id_assessment)
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (expired) AS rows_deleted,
       rows_before - rows_deleted AS rows_kept, count(*) FILTER (expired IS NULL) AS rows_undated
FROM raw LEFT JOIN runs ON trim(module, ' ') = code_module AND trim(presentation, ' ') = code_presentation
GROUP BY table_name
