WITH split AS (
    SELECT file_id, delivered_at, source_table,
           array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], '') AS text,
           regexp_extract_all(text, '(?:"(?:[^"]|"")*"|[^,\n]*?)(?:,|\r?\n|\z)') AS tokens,
           -- A character outside Latin-1 marks the line breaks that follow a whole field.
           array_to_string([regexp_replace(token, '\r?\n\z', chr(256)) FOR token IN tokens], '') AS marked,
           [line FOR line IN string_split(marked, chr(256)) IF line != ''] AS lines
    FROM extract_files
), numbered AS (
    SELECT file_id, delivered_at, source_table, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM split
)
SELECT file_id, delivered_at, source_table, line_no,
       [if(regexp_full_match(field, '(?s)".*"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields,
       [trim(nullif(field, '?'), ' ') FOR field IN fields] AS cell,
       if(source_table = 'student_info', [cell[3], cell[9], cell[10]], cell[3:5]) AS numbers
FROM numbered
