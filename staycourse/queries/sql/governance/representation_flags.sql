SELECT attribute, min(retained_to_day_30) / nullif(max(retained_to_day_30), 0) AS retention_ratio,
       max(withdrew_after_30_rate) - min(withdrew_after_30_rate) AS withdrawal_gap,
       max(no_vle_activity_rate) - min(no_vle_activity_rate) AS no_activity_gap,
       first(group_name ORDER BY retained_to_day_30, group_name) AS least_retained,
       first(group_name ORDER BY retained_to_day_30 DESC, group_name) AS most_retained,
       coalesce(list(group_name ORDER BY group_name) FILTER (population_n < 300), []) AS small_groups,
       coalesce(retention_ratio < 0.8, false) AS low_retention,
       (len(small_groups) > 0)::INT + low_retention::INT AS flag_count
FROM representation_report
GROUP BY attribute
