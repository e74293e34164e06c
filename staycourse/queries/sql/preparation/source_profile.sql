SELECT 'courses' AS table_name, * FROM raw_columns(courses)
UNION ALL SELECT 'assessments' AS table_name, * FROM raw_columns(assessments)
UNION ALL SELECT 'vle_sites' AS table_name, * FROM raw_columns(vle_sites)
UNION ALL SELECT 'student_info' AS table_name, * FROM raw_columns(student_info)
UNION ALL SELECT 'student_registration' AS table_name, * FROM raw_columns(student_registration)
UNION ALL SELECT 'student_assessment' AS table_name, * FROM raw_columns(student_assessment)
UNION ALL SELECT 'student_vle' AS table_name, * FROM raw_columns(student_vle)
