WITH inputs AS (
    SELECT code_presentation, feature, value FROM numeric_inputs(modelling_frame)
    UNION ALL SELECT code_presentation, 'code_module', dense_rank() OVER (ORDER BY code_module) FROM modelling_frame
), sides AS (
    SELECT *, false AS is_base FROM inputs
    UNION ALL
    SELECT batch, feature, value, true FROM inputs, (SELECT DISTINCT code_presentation AS batch FROM inputs)
    WHERE code_presentation = (SELECT min(code_presentation) FROM inputs)
), shares AS (
    SELECT code_presentation, feature, value,
           count(*) FILTER (NOT is_base) / nullif(sum(count(*) FILTER (NOT is_base)) OVER pair, 0) AS p,
           count(*) FILTER (is_base) / nullif(sum(count(*) FILTER (is_base)) OVER pair, 0) AS q
    FROM sides WHERE value IS NOT NULL GROUP BY 1, 2, 3 WINDOW pair AS (PARTITION BY code_presentation, feature)
), distances AS (
    SELECT code_presentation, feature, count(*) AS kinds, sum(strip) AS area,
           sqrt(abs(sum(if(p = 0, 0, p * ln(2 * p / (p + q))) + if(q = 0, 0, q * ln(2 * q / (p + q)))) / 2)) AS js
    FROM (SELECT *, abs(sum(p - q) OVER rising) * (lead(value) OVER rising - value) AS strip
          FROM shares WINDOW rising AS (PARTITION BY code_presentation, feature ORDER BY value))
    GROUP BY 1, 2
)
SELECT code_presentation, feature,
       if(feature != 'code_module' AND kinds > 5, 'wasserstein', 'jensen_shannon') AS drift_test,
       if(drift_test = 'wasserstein', area / greatest(spread, 0.001), js) AS drift_score,
       coalesce(drift_score >= 0.1, false) AS drifted,
       sum(drifted::INT) OVER (PARTITION BY code_presentation) / 20 AS share_drifted
FROM (SELECT code_presentation, feature, stddev_pop(value) FILTER (is_base) AS spread FROM sides GROUP BY 1, 2)
LEFT JOIN distances USING (code_presentation, feature)
