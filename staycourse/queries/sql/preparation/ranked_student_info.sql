SELECT *,
       list_position([(10 * n) || '-' || (10 * n + 10) || '%' FOR n IN range(10)], imd_band) AS imd_rank,
       list_position(['0-35', '35-55', '55<='], age_band) AS age_rank,
       list_position(['No Formal quals', 'Lower Than A Level', 'A Level or Equivalent', 'HE Qualification',
                      'Post Graduate Qualification'], highest_education) AS education_rank,
       list_position(['Distinction', 'Pass', 'Fail', 'Withdrawn'], final_result) AS result_rank
FROM (SELECT * REPLACE (if(imd_band = '10-20', '10-20%', imd_band) AS imd_band) FROM unambiguous_student_info)
