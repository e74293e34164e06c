WITH salts(salt_cycle, salt) AS (VALUES (1, $STAYCOURSE_SALT_SECRET), (2, $STAYCOURSE_NEXT_SALT_SECRET)),
pads AS (
    SELECT salt_cycle,
           unhex(string_agg(printf('%02x', xor(ascii(salt[place]), 54)), '' ORDER BY place)) AS inner_pad,
           unhex(string_agg(printf('%02x', xor(ascii(salt[place]), 92)), '' ORDER BY place)) AS outer_pad
    FROM salts, range(1, 65) places(place)
    GROUP BY salt_cycle
)
SELECT salt_cycle, sha256(outer_pad || unhex(sha256(inner_pad || encode(id_student::VARCHAR))))[:16] AS learner_key,
       source_rows, id_student
FROM pads, (SELECT id_student, count(*) AS source_rows FROM student_registration GROUP BY id_student)
