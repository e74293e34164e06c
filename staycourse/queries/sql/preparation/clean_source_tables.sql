WITH counts(table_name, typed, different, unambiguous, clean) AS (
    SELECT 'courses', count(*), count(DISTINCT t),
           (SELECT count(*) FROM cleaned_courses), (SELECT count(*) FROM cleaned_courses)
    FROM typed_courses t WHERE NOT junk
    UNION ALL
    SELECT 'assessments', count(*), count(DISTINCT t),
           (SELECT count(*) FROM cleaned_assessments), (SELECT count(*) FROM cleaned_assessments)
    FROM typed_assessments t WHERE NOT junk
    UNION ALL
    SELECT 'vle_sites', count(*), count(DISTINCT t),
           (SELECT count(*) FROM cleaned_vle_sites), (SELECT count(*) FROM cleaned_vle_sites)
    FROM typed_vle_sites t WHERE NOT junk
    UNION ALL
    SELECT 'student_info', count(*), count(DISTINCT t),
           (SELECT count(*) FROM unambiguous_student_info), (SELECT count(*) FROM cleaned_student_info)
    FROM typed_student_info t WHERE NOT junk
    UNION ALL
    SELECT 'student_registration', count(*), count(DISTINCT t),
           (SELECT count(*) FROM cleaned_student_registration), (SELECT count(*) FROM cleaned_student_registration)
    FROM typed_student_registration t WHERE NOT junk
    UNION ALL
    SELECT 'student_assessment', count(*), count(DISTINCT t),
           (SELECT count(*) FROM cleaned_student_assessment), (SELECT count(*) FROM cleaned_student_assessment)
    FROM typed_student_assessment t WHERE NOT junk
)
SELECT table_name, typed AS rows_typed, typed - different AS exact_repeats, different - unambiguous AS conflicting_rows,
       unambiguous - clean AS unknown_level_rows, clean AS rows_clean
FROM counts
