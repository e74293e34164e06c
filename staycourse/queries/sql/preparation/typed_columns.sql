WITH sound AS (SELECT * EXCLUDE (junk) FROM $rows WHERE NOT junk)
SELECT column_name, count(*) AS rows_typed, (SELECT count(*) FROM $rows WHERE junk) AS rows_junk,
       count(*) - count(text) AS null_cells, count(DISTINCT text) AS distinct_values
FROM cells(sound)
GROUP BY column_name
