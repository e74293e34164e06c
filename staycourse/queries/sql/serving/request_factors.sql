SELECT request_id, list(feature ORDER BY abs(contribution) DESC, feature)[:3] AS top_factors,
       list(feature || if(contribution > 0, ':raises', ':lowers') ORDER BY abs(contribution) DESC, feature)[:3] AS top_reasons
FROM shapley_values(request_features)
GROUP BY request_id
