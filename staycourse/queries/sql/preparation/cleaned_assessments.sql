SELECT *
FROM (SELECT DISTINCT * EXCLUDE (junk) FROM typed_assessments WHERE NOT junk)
QUALIFY count(*) OVER (PARTITION BY id_assessment) = 1
