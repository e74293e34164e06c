WITH changes AS (
    SELECT cell[1] AS code_module, cell[2] AS code_presentation, try_cast(cell[3] AS BIGINT) AS id_student,
           try_cast(cell[4] AS BIGINT) AS entry_day, try_cast(cell[5] AS BIGINT) AS exit_day, file_id
    FROM delivered_lines JOIN ingest_extract_files USING (file_id, source_table)
    WHERE source_table = 'student_registration' AND status = 'accepted' AND line_no > 1
      AND code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_student IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY code_module, code_presentation, id_student ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT code_module, code_presentation, id_student,
       if(file_id IS NULL, t.date_registration, entry_day) AS date_registration,
       if(file_id IS NULL, t.date_unregistration, exit_day) AS date_unregistration,
       file_id AS source_file_id,
       CASE WHEN t.id_student IS NULL THEN 'inserted'
            WHEN file_id IS NOT NULL AND (entry_day IS DISTINCT FROM t.date_registration
                                          OR exit_day IS DISTINCT FROM t.date_unregistration) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM cleaned_student_registration t FULL JOIN changes USING (code_module, code_presentation, id_student)
