SELECT measure, max(rate) FILTER (group_name = '0-10%') AS most_deprived,
       max(rate) FILTER (group_name = '90-100%') AS least_deprived, most_deprived - least_deprived AS gap
FROM representation_report UNPIVOT INCLUDE NULLS (rate FOR measure IN (
    retained_to_day_30, withdrew_after_30_rate, non_completion_rate, no_vle_activity_rate, no_early_score_rate))
WHERE attribute = 'imd_band'
GROUP BY measure
