SELECT code_module, code_presentation, id_student,
       coalesce(sum(sum_click) FILTER (date_click < 0), 0)::BIGINT AS clicks_pre_start,
       coalesce(sum(sum_click) FILTER (date_click >= 0), 0)::BIGINT AS clicks_0_29,
       coalesce(sum(sum_click) FILTER (date_click BETWEEN 0 AND 6), 0)::BIGINT AS clicks_wk1,
       coalesce(sum(sum_click) FILTER (date_click BETWEEN 7 AND 13), 0)::BIGINT AS clicks_wk2,
       coalesce(sum(sum_click) FILTER (date_click BETWEEN 14 AND 20), 0)::BIGINT AS clicks_wk3,
       coalesce(sum(sum_click) FILTER (date_click >= 21), 0)::BIGINT AS clicks_wk4,
       count(DISTINCT date_click) FILTER (date_click >= 0) AS active_days_0_29,
       count(DISTINCT id_site) FILTER (date_click >= 0) AS distinct_sites_0_29,
       coalesce(min(date_click) FILTER (date_click >= 0), -1)::BIGINT AS first_active_day
FROM $rows
WHERE date_click < 30
GROUP BY ALL
