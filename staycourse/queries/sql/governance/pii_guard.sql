SELECT 'student_info' AS table_name, * FROM identifier_findings(student_info)
UNION ALL SELECT 'student_registration' AS table_name, * FROM identifier_findings(student_registration)
UNION ALL SELECT 'cohort_uploads' AS table_name, * FROM identifier_findings(cohort_uploads)
