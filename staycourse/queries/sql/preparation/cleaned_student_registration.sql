SELECT *
FROM (SELECT DISTINCT * EXCLUDE (junk) FROM typed_student_registration WHERE NOT junk)
QUALIFY count(*) OVER (PARTITION BY code_module, code_presentation, id_student) = 1
