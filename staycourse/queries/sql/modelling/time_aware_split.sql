SELECT learner_key, code_module, code_presentation,
       CASE WHEN code_presentation < max(code_presentation) OVER () THEN 'train'
            WHEN code_presentation > min(code_presentation) OVER (PARTITION BY learner_key) THEN 'dropped'
            ELSE 'test' END AS split_role
FROM modelling_frame
