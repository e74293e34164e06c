-- The feature checks, and those in a table "own_checks" of the same shape.
WITH counts(column_name) AS (
    SELECT unnest(['clicks_pre_start', 'clicks_0_29', 'clicks_wk1', 'clicks_wk2', 'clicks_wk3', 'clicks_wk4',
                   'n_due_by_30', 'n_submitted_by_30', 'n_banked_by_30', 'distinct_sites_0_29'])
), rules(check_kind, column_name, terms) AS (
    SELECT * FROM (VALUES
        ('between', 'studied_credits', ['30', '655']), ('between', 'num_of_prev_attempts', ['0', '6']),
        ('between', 'date_registration', ['-400', '200']), ('between', 'active_days_0_29', ['0', '30']),
        ('between', 'first_active_day', ['-1', '29']), ('between', 'submit_rate_by_30', ['0', '1']),
        ('between', 'mean_score_by_30', ['0', '100']), ('not_null', 'date_registration', ['1']),
        ('in_set', 'no_vle_activity', ['0', '1']), ('in_set', 'label_withdrew_after_30', ['0', '1']),
        ('in_set', 'label_non_completion', ['0', '1']))
    UNION ALL SELECT 'between', column_name, ['0', 'inf'] FROM counts
    UNION ALL SELECT 'not_null', column_name, ['0'] FROM counts
    UNION ALL SELECT * FROM own_checks
)
SELECT check_kind, column_name, if(check_kind = 'not_null', count(kind), count(text)) AS checked,
       count(kind) FILTER (CASE check_kind
           WHEN 'not_null' THEN text IS NULL
           WHEN 'between' THEN text::DOUBLE NOT BETWEEN terms[1]::DOUBLE AND terms[2]::DOUBLE
           WHEN 'in_set' THEN NOT list_contains(terms, text)
           WHEN 'pattern' THEN NOT regexp_full_match(text, terms[1])
           WHEN 'no_sentinel' THEN regexp_full_match(text, '[\s\v]*\?[\s\v]*') END)::DOUBLE AS observed,
       100 * observed <= if(check_kind = 'not_null', terms[1]::INT, 0) * checked AS passed
FROM cells($rows) RIGHT JOIN rules USING (column_name)
GROUP BY check_kind, column_name, terms
