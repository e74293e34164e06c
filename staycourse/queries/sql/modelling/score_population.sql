SELECT learner_key, code_module, code_presentation, margin, risk_score, risk_score >= 0.5932 AS flagged FROM scored_frame
