-- Changed inputs with their totals, days, sites and derived inputs brought in line.
SELECT * REPLACE (
    list_sum(weeks) AS clicks_0_29,
    least(distinct_sites_0_29, list_sum(weeks)) AS distinct_sites_0_29,
    least(greatest(active_days_0_29, len([w FOR w IN weeks IF w > 0])),
          least(weeks[1], 7) + least(weeks[2], 7) + least(weeks[3], 7) + least(weeks[4], 9)) AS active_days_0_29,
    coalesce(nullif(first_active_day, -1), [7 * (w - 1) FOR w IN [1, 2, 3, 4] IF weeks[w] > 0][1], -1) AS first_active_day,
    n_submitted_by_30 / nullif(n_due_by_30, 0) AS submit_rate_by_30,
    (list_sum(weeks) = 0 AND clicks_pre_start = 0)::DOUBLE AS no_vle_activity)
FROM (SELECT *, [clicks_wk1, clicks_wk2, clicks_wk3, clicks_wk4] AS weeks FROM $rows)
