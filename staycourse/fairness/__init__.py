"""Group fairness metrics and bias mitigation."""
