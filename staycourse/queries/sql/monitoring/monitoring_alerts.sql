WITH stability AS (SELECT * FROM score_psi)
SELECT *, if(bool_or(severity = 'high') OVER (PARTITION BY alert_scope), 'alert', 'warning') AS scope_status
FROM fired_alerts(holdout_outcomes)
