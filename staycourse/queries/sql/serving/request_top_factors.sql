SELECT request_id, top_factors FROM request_factors
