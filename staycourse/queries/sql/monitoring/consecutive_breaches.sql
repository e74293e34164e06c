WITH RECURSIVE signals AS (
    SELECT *, row_number() OVER (PARTITION BY signal_name ORDER BY code_presentation) AS n
    FROM (
        SELECT code_presentation, 'auc' AS signal_name, roc_auc AS figure FROM batch_performance
        UNION ALL SELECT through_presentation, attribute, recall_gap FROM running_fairness WHERE attribute != 'imd_band'
    )
), streaks AS (
    SELECT DISTINCT signal_name, 0::BIGINT AS n, NULL::DOUBLE AS previous, 0 AS streak FROM signals
    UNION ALL
    SELECT s.signal_name, s.n, figure,
           CASE WHEN s.signal_name = 'auc' THEN if(figure < 0.7, streak + 1, 0)
                WHEN figure IS NULL THEN 0 WHEN figure > previous THEN streak + 1 ELSE 1 END
    FROM streaks JOIN signals s ON s.signal_name = streaks.signal_name AND s.n = streaks.n + 1
)
SELECT code_presentation, signal_name, figure, streak, streak >= if(signal_name = 'auc', 2, 3) AS escalate
FROM signals JOIN streaks USING (signal_name, n)
