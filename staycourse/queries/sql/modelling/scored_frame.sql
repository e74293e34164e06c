SELECT *, label_non_completion = 1 AS positive FROM scored(modelling_frame)
