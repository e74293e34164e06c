SELECT *, ln(1 + greatest([clicks_wk1, clicks_wk2, clicks_wk3, clicks_wk4][week_no], 0)) AS activity
FROM $rows, (SELECT unnest([1, 2, 3, 4]) AS week_no)
