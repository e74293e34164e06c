-- What top_reasons returns, apart from its wording.
SELECT explanation_id, (row_number() OVER (PARTITION BY explanation_id ORDER BY abs(effect) DESC, feature))::INT AS reason_rank,
       feature, effect, if(effect > 0, 'raises risk', 'lowers risk') AS direction
FROM stored_effects
QUALIFY reason_rank <= 5
