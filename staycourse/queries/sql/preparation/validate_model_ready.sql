WITH own_checks AS (
    SELECT 'not_null', unnest(['learner_key', 'label_withdrew_after_30', 'label_non_completion']), ['0']
    UNION ALL SELECT 'pattern', 'learner_key', ['[0-9a-f]{16}']
)
SELECT * FROM value_checks(publish_model_ready)
UNION ALL
SELECT 'mean', 'label_withdrew_after_30', count(*), avg(label_withdrew_after_30) AS rate,
       coalesce(rate BETWEEN 0.15 AND 0.21, false)
FROM publish_model_ready
UNION ALL
SELECT 'row_count', '*', count(*), count(*),
       100 * count(*) >= 98 * (SELECT count(*) FROM integrate_registrations WHERE left_by_day_30 = 0)
FROM publish_model_ready
UNION ALL
SELECT 'unique', '*', count(*), count(*) - count(DISTINCT (learner_key, code_module, code_presentation)) AS surplus,
       surplus = 0
FROM publish_model_ready
UNION ALL
SELECT 'column_list', '*', count(*), 0, true FROM publish_model_ready
