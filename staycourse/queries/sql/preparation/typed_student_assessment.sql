SELECT
    NOT regexp_full_match(coalesce(trim(nullif(score, '?'), ' '), ''), '(-?[0-9]{1,9}(\.[0-9]+)?)?') AS junk,
    id_assessment,
    id_student,
    date_submitted,
    is_banked,
    try_cast(trim(nullif(score, '?'), ' ') AS DOUBLE) AS score
FROM student_assessment
