WITH on_time AS (
    SELECT * FROM student_vle
    WHERE CASE WHEN regexp_full_match(code_presentation, '[0-9]{4}[BJ]')
               THEN make_timestamp(epoch_us(loaded_at))::DATE
                    <= make_date(code_presentation[:4]::INT, if(code_presentation[5] = 'B', 2, 10), 1) + 30
               ELSE true END
)
SELECT merged.*,
       CASE WHEN early.id_student IS NULL THEN 'inserted' WHEN early = merged THEN 'unchanged' ELSE 'updated' END
           AS merge_action
FROM window_figures(on_time) early
RIGHT JOIN aggregate_early_window merged
    ON early.code_module = merged.code_module AND early.code_presentation = merged.code_presentation
    AND early.id_student = merged.id_student
