WITH strongest AS (
    SELECT feature FROM stored_effects WHERE feature != 'code_module' GROUP BY 1 ORDER BY avg(abs(effect)) DESC, 1 LIMIT 4
), points AS (
    SELECT feature AS part, effect,
           CASE feature WHEN 'submit_rate_by_30' THEN inputs.n_submitted_by_30 / nullif(inputs.n_due_by_30, 0)
                        WHEN 'date_registration_missing' THEN (inputs.date_registration IS NULL)::INT
                        WHEN 'no_vle_activity' THEN (inputs.clicks_0_29 = 0 AND inputs.clicks_pre_start = 0)::INT
                        ELSE (to_json(inputs) ->> feature)::DOUBLE END AS value
    FROM stored_effects JOIN strongest USING (feature)
), edges AS (
    SELECT part, if(part = 'submit_rate_by_30', [0, 0.001, 0.999, 1], list(DISTINCT quantile)) AS edges
    FROM quantiles(points) WHERE permille % 125 = 0 GROUP BY part
), bands AS (
    SELECT part AS feature, min(value) AS low_value, max(value) AS high_value, count(*) AS n_records, avg(effect) AS effect
    FROM points LEFT JOIN edges USING (part)
    WHERE value IS NULL OR value BETWEEN list_min(edges) AND list_max(edges)
    GROUP BY part, if(value IS NULL, 0, greatest(1, len([edge FOR edge IN edges IF edge < value])))
    HAVING count(*) >= 10
)
SELECT feature, (count(low_value) OVER (PARTITION BY feature ORDER BY low_value NULLS FIRST))::INT AS band_no,
       low_value, high_value, n_records, effect
FROM bands
