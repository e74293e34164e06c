WITH own_checks AS (
    SELECT 'not_null', unnest(['code_module', 'code_presentation', 'id_student', 'final_result']), ['0']
    UNION ALL SELECT 'not_null', 'imd_band', ['5']
    UNION ALL SELECT 'in_set', unnest(['in_population', 'left_by_day_30', 'label_conflict']), ['0', '1']
    UNION ALL SELECT 'in_set', 'gender', ['F', 'M']
    UNION ALL SELECT 'in_set', 'disability', ['Y', 'N']
    UNION ALL SELECT 'in_set', 'age_band', ['0-35', '35-55', '55<=']
    UNION ALL SELECT 'in_set', 'final_result', ['Distinction', 'Pass', 'Fail', 'Withdrawn']
    UNION ALL SELECT 'in_set', 'imd_band', [(10 * n) || '-' || (10 * n + 10) || '%' FOR n IN range(10)]
    UNION ALL SELECT 'in_set', 'highest_education', ['No Formal quals', 'Lower Than A Level', 'A Level or Equivalent',
                                                     'HE Qualification', 'Post Graduate Qualification']
    UNION ALL SELECT 'no_sentinel', unnest(['code_module', 'code_presentation', 'gender', 'region', 'disability']), []
)
SELECT * FROM value_checks(integrate_registrations)
UNION ALL
SELECT 'sum', 'label_conflict', count(*), coalesce(sum(label_conflict), 0) AS total, 1000 * total <= 6 * count(*)
FROM integrate_registrations
UNION ALL
SELECT 'row_count', '*', count(*), count(*), count(*) = (SELECT count(*) FROM cleaned_student_registration)
FROM integrate_registrations
UNION ALL
SELECT 'unique', '*', count(*), count(*) - count(DISTINCT (code_module, code_presentation, id_student)) AS surplus,
       surplus = 0
FROM integrate_registrations
