SELECT learner_key, code_module, code_presentation, z[1] AS z_wk1, z[2] AS z_wk2, z[3] AS z_wk3, z[4] AS z_wk4, segment
FROM segmented(modelling_frame)
