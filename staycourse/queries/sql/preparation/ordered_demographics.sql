SELECT code_module, code_presentation, id_student, imd_band, imd_rank, age_band, age_rank,
       highest_education, education_rank, final_result, result_rank
FROM cleaned_student_info
