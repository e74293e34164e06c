SELECT 'courses' AS table_name, * FROM typed_columns(typed_courses)
UNION ALL SELECT 'assessments' AS table_name, * FROM typed_columns(typed_assessments)
UNION ALL SELECT 'vle_sites' AS table_name, * FROM typed_columns(typed_vle_sites)
UNION ALL SELECT 'student_info' AS table_name, * FROM typed_columns(typed_student_info)
UNION ALL SELECT 'student_registration' AS table_name, * FROM typed_columns(typed_student_registration)
UNION ALL SELECT 'student_assessment' AS table_name, * FROM typed_columns(typed_student_assessment)
