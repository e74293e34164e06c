WITH headers(source_table, header) AS (VALUES
    ('student_info', ['code_module', 'code_presentation', 'id_student', 'gender', 'region', 'highest_education',
                      'imd_band', 'age_band', 'num_of_prev_attempts', 'studied_credits', 'disability', 'final_result']),
    ('student_registration', ['code_module', 'code_presentation', 'id_student', 'date_registration',
                              'date_unregistration'])
)
SELECT file_id, f.source_table,
       CASE WHEN count(*) FILTER (line_no = 1 AND fields = header) = 0 THEN 'bad_header'
            WHEN bool_or(len(fields) != len(header)) THEN 'bad_row'
            WHEN bool_or(line_no > 1 AND len([n FOR n IN numbers IF NOT regexp_full_match(n, '(-?[0-9]{1,18})?')]) > 0)
                THEN 'bad_number'
            ELSE 'accepted' END AS status,
       if(status = 'accepted', count(*) - 1, 0) AS rows_loaded,
       if(status = 'accepted', sum(len(cell) - list_count(cell) + len([n FOR n IN numbers IF n = ''])), 0)::BIGINT
           AS null_cells
FROM extract_files f LEFT JOIN headers USING (source_table) LEFT JOIN delivered_lines USING (file_id)
GROUP BY 1, 2
