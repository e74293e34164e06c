-- Each non-null contribution of each distinct stored record.
UNPIVOT (SELECT DISTINCT explanation_id, model_info.version AS model_version, inputs, contributions.* FROM explanation_log)
ON COLUMNS(* EXCLUDE (explanation_id, model_version, inputs)) INTO NAME feature VALUE effect
