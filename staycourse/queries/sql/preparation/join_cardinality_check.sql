WITH info_typed AS (SELECT * FROM typed_student_info WHERE NOT junk)
SELECT 'info_typed' AS joined_table, * FROM join_effects(info_typed)
UNION ALL SELECT 'info_clean', * FROM join_effects(cleaned_student_info)
UNION ALL SELECT 'early_window', * FROM join_effects(aggregate_early_window)
UNION ALL SELECT 'label_conflicts', * FROM join_effects(label_conflicts)
