SELECT *
FROM (SELECT DISTINCT * EXCLUDE (junk) FROM typed_courses WHERE NOT junk)
QUALIFY count(*) OVER (PARTITION BY code_module, code_presentation) = 1
