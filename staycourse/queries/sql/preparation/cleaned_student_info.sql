SELECT *
FROM ranked_student_info
WHERE (imd_band IS NULL OR imd_rank > 0) AND (age_band IS NULL OR age_rank > 0)
  AND (highest_education IS NULL OR education_rank > 0) AND (final_result IS NULL OR result_rank > 0)
