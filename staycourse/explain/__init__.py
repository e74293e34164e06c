"""Risk score explanations: feature contributions, counterfactuals and what-if scenarios."""
