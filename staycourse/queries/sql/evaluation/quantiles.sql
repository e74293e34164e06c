-- Interpolated quantiles of "value" within each "part", in steps of a thousandth.
SELECT part, permille,
       sorted[place // 1000 + 1] + (sorted[(place + 999) // 1000 + 1] - sorted[place // 1000 + 1]) * (place % 1000 / 1000)
           AS quantile
FROM (
    SELECT *, permille * (len(sorted) - 1) AS place
    FROM (SELECT part, list(value ORDER BY value) AS sorted FROM $rows WHERE value IS NOT NULL GROUP BY part),
         range(1001) grid(permille)
)
