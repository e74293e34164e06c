SELECT column_name, label, count(*) AS n_rows
FROM typed_student_info UNPIVOT (label FOR column_name IN (imd_band, age_band, highest_education, final_result))
WHERE NOT junk AND NOT CASE column_name
    WHEN 'imd_band' THEN label = '10-20' OR label IN (SELECT n || '-' || (n + 10) || '%' FROM range(0, 100, 10) t(n))
    WHEN 'age_band' THEN label IN ('0-35', '35-55', '55<=')
    WHEN 'final_result' THEN label IN ('Distinction', 'Pass', 'Fail', 'Withdrawn')
    ELSE label IN ('No Formal quals', 'Lower Than A Level', 'A Level or Equivalent', 'HE Qualification',
                   'Post Graduate Qualification') END
GROUP BY 1, 2
