WITH norms AS (
    SELECT code_module, list(log_mean ORDER BY week_no) AS means, list(log_std ORDER BY week_no) AS spreads
    FROM segment_reference_stats GROUP BY code_module HAVING count(*) FILTER (log_std > 0) = 4
), placed AS (
    SELECT *, [(ln(1 + greatest([clicks_wk1, clicks_wk2, clicks_wk3, clicks_wk4][w], 0)) - means[w]) / spreads[w]
               FOR w IN [1, 2, 3, 4]] AS z
    FROM $rows LEFT JOIN norms USING (code_module)
), measured AS (
    SELECT *, [(z[1] - c[1]) ^ 2 + (z[2] - c[2]) ^ 2 + (z[3] - c[3]) ^ 2 + (z[4] - c[4]) ^ 2
               FOR c IN [[1, 1, 1, 1], [0.5, 0, -0.5, -1], [-1, -0.5, 0, 0.5], [-1, -1, -1, -1]]] AS distances
    FROM placed
)
SELECT *, if(z[1] IS NULL, NULL,
             ['Steady', 'Slipping', 'Late starter', 'Disengaged'][list_position(distances, list_min(distances))]) AS segment
FROM measured
