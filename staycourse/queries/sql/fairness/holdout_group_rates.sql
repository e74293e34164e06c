WITH decided AS (SELECT 0 AS part, * FROM decisions(holdout_outcomes))
SELECT *, positives >= 100 AS gated FROM group_rates(decided)
