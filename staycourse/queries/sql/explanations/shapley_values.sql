WITH cases AS MATERIALIZED (SELECT *, row_number() OVER () AS case_no FROM $rows),
inputs AS (SELECT case_no, feature FROM numeric_inputs(cases) UNION ALL SELECT case_no, 'code_module' FROM cases),
parts AS (
    SELECT case_no, feature, sum(part) AS total
    FROM leaf_misses(cases) JOIN leaf_shapley_values USING (leaf_id, misses) GROUP BY ALL
)
SELECT cases.* EXCLUDE (case_no), feature, coalesce(total, 0) AS contribution
FROM cases JOIN inputs USING (case_no) LEFT JOIN parts USING (case_no, feature)
