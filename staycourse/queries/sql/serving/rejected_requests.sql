WITH fields(place, field_name, low, high) AS (VALUES
    (1, 'code_module', NULL, NULL), (2, 'num_of_prev_attempts', 0, 6), (3, 'studied_credits', 30, 655),
    (4, 'date_registration', -400, 200), (5, 'n_due_by_30', 0, NULL), (6, 'n_submitted_by_30', 0, NULL),
    (7, 'n_banked_by_30', 0, NULL), (8, 'mean_score_by_30', 0, 100), (9, 'clicks_pre_start', 0, NULL),
    (10, 'clicks_0_29', 0, NULL), (11, 'clicks_wk1', 0, NULL), (12, 'clicks_wk2', 0, NULL), (13, 'clicks_wk3', 0, NULL),
    (14, 'clicks_wk4', 0, NULL), (15, 'active_days_0_29', 0, 30), (16, 'distinct_sites_0_29', 0, NULL),
    (17, 'first_active_day', -1, 29)
), typed AS (
    SELECT request_id, fields.*, coalesce(trim(to_json(u) ->> field_name, ' '), '') AS text,
           try_cast(text AS DOUBLE) AS number, field_name IN ('date_registration', 'mean_score_by_30') AS fractional
    FROM (SELECT * EXCLUDE (received_at, learner_ref) FROM cohort_uploads) u, fields
), faults AS (
    SELECT request_id, field_name,
           CASE WHEN text = '' THEN if(fractional OR field_name = 'n_banked_by_30', NULL, 'missing')
                WHEN field_name = 'code_module'
                    THEN if(upper(text) IN ('AAA', 'BBB', 'CCC', 'DDD', 'EEE', 'FFF', 'GGG'), NULL, 'out_of_range')
                WHEN NOT regexp_full_match(text, '-?[0-9]{1,9}(\.[0-9]+)?') THEN 'not_a_number'
                WHEN NOT fractional AND regexp_matches(text, '\..*[1-9]') THEN 'not_whole'
                WHEN number < low OR number > high THEN 'out_of_range' END AS problem,
           place + if(problem = 'out_of_range', 100, 0) AS turn
    FROM typed
    UNION ALL
    SELECT request_id, 'n_submitted_by_30', 'exceeds_due', 200 FROM typed GROUP BY 1
    HAVING max(number) FILTER (place = 6) > max(number) FILTER (place = 5)
    UNION ALL
    SELECT request_id, 'clicks_0_29', 'weekly_sum', 201 FROM typed GROUP BY 1
    HAVING max(number) FILTER (place = 10) != sum(number) FILTER (place BETWEEN 11 AND 14)
), lines AS (
    SELECT request_id, upload_id, 1 + row_number() OVER (PARTITION BY upload_id ORDER BY request_id) AS line_no
    FROM cohort_uploads
)
SELECT request_id, upload_id, line_no, arg_min(field_name, turn) AS field_name, arg_min(problem, turn) AS problem
FROM faults JOIN lines USING (request_id)
WHERE faults.problem IS NOT NULL
GROUP BY 1, 2, 3
