WITH tails AS (
    SELECT cut_bin, coalesce(sum(learners) FILTER (bin_no >= cut_bin), 0) AS reached, sum(learners) AS everybody
    FROM score_histograms, range(1000) bins(cut_bin) WHERE attribute = 'gender' GROUP BY cut_bin
), cuts AS (
    SELECT capacity_percent::INT AS capacity_percent,
           first(cut_bin ORDER BY abs(100 * reached - capacity_percent * everybody), cut_bin)::INT AS cut_bin
    FROM tails, range(10, 51) grid(capacity_percent) GROUP BY 1
), rates AS (
    SELECT capacity_percent, attribute, group_name, cut_bin,
           coalesce(sum(learners) FILTER (non_completion AND bin_no >= cut_bin)
                    / sum(learners) FILTER (non_completion), 0) AS recall,
           coalesce(sum(learners) FILTER (bin_no >= cut_bin), 0) / sum(learners) AS flag_rate,
           sum(learners * non_completion::INT) >= 100 AS gated
    FROM score_histograms, cuts GROUP BY ALL
)
SELECT * FROM rates LEFT JOIN (
    SELECT capacity_percent, attribute, max(recall) - min(recall) AS recall_gap,
           min(flag_rate) / nullif(max(flag_rate), 0) AS flag_rate_ratio
    FROM rates WHERE gated GROUP BY ALL HAVING count(*) >= 2
) USING (capacity_percent, attribute)
