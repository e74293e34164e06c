SELECT *
FROM (SELECT DISTINCT * EXCLUDE (junk) FROM typed_student_assessment WHERE NOT junk)
QUALIFY count(*) OVER (PARTITION BY id_assessment, id_student) = 1
