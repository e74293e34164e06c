SELECT code_module, code_presentation, id_student,
       if(date_unregistration IS NULL, 'withdrawn_without_unregistration_date',
          'unregistration_date_but_not_withdrawn') AS reason
FROM cleaned_student_info JOIN cleaned_student_registration USING (code_module, code_presentation, id_student)
WHERE coalesce(final_result = 'Withdrawn', false) = (date_unregistration IS NULL)
