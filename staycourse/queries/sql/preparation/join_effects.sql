WITH joined AS (
    SELECT other.id_student AS partner
    FROM cleaned_student_registration LEFT JOIN $rows other USING (code_module, code_presentation, id_student)
), other_keys AS (
    SELECT code_module, code_presentation, id_student, count(*) AS copies FROM $rows GROUP BY ALL
)
SELECT (SELECT count(*) FROM cleaned_student_registration) AS base_rows,
       (SELECT count(*) FROM joined) AS joined_rows,
       (SELECT count(*) FROM joined WHERE partner IS NULL) AS unmatched_rows,
       (SELECT count(*) FROM other_keys
        ANTI JOIN cleaned_student_registration USING (code_module, code_presentation, id_student)) AS orphan_keys,
       count(*) AS repeated_keys, count(*) = 0 AS one_to_one
FROM other_keys
WHERE copies > 1
