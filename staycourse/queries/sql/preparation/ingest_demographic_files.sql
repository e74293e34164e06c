SELECT file_id, line_no, cell[1] AS code_module, cell[2] AS code_presentation, try_cast(cell[3] AS BIGINT) AS id_student,
       cell[4] AS gender, cell[5] AS region, cell[6] AS highest_education, cell[7] AS imd_band, cell[8] AS age_band,
       try_cast(cell[9] AS BIGINT) AS num_of_prev_attempts, try_cast(cell[10] AS BIGINT) AS studied_credits,
       cell[11] AS disability, cell[12] AS final_result
FROM delivered_lines JOIN ingest_extract_files USING (file_id, source_table)
WHERE source_table = 'student_info' AND status = 'accepted' AND line_no > 1
