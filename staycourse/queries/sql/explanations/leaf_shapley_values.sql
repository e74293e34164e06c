-- Shapley values by their definition, over all coalitions of a leaf's features, for every pattern of misses.
WITH players AS (
    SELECT leaf_id, leaf_value, feature, player_no, product(cover_share) AS share,
           (count(*) OVER (PARTITION BY leaf_id))::INT AS n
    FROM leaf_tests GROUP BY 1, 2, 3, 4
), subsets AS (SELECT leaf_id, unnest(range(1 << max(n)))::INT AS bits FROM players GROUP BY leaf_id),
worths AS (
    SELECT leaf_id, m.bits AS misses, c.bits AS coalition,
           leaf_value * product(if((c.bits >> player_no) & 1 = 1, 1 - ((m.bits >> player_no) & 1), share)) AS worth
    FROM players JOIN subsets m USING (leaf_id) JOIN subsets c USING (leaf_id) GROUP BY 1, 2, 3, leaf_value
)
SELECT leaf_id, misses, if(starts_with(feature, 'code_module_'), 'code_module', feature) AS feature,
       sum(CASE WHEN (coalition >> player_no) & 1 = 1
                THEN worth * gamma(bit_count(coalition)) * gamma(n - bit_count(coalition) + 1)
                ELSE -worth * gamma(bit_count(coalition) + 1) * gamma(n - bit_count(coalition)) END / gamma(n + 1)) AS part
FROM players JOIN worths USING (leaf_id)
GROUP BY ALL
