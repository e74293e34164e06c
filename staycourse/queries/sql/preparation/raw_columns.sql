SELECT column_name, count(*) AS n_rows, count(*) - count(nullif(text, '?')) AS missing_cells,
       count(DISTINCT nullif(text, '?')) AS distinct_values,
       min(try_cast(text AS BIGINT)) FILTER (kind IN ('INTEGER', 'BIGINT')) AS min_value,
       max(try_cast(text AS BIGINT)) FILTER (kind IN ('INTEGER', 'BIGINT')) AS max_value
FROM cells($rows)
GROUP BY column_name
