"""Performance, drift and fairness of a deployed model over time."""
