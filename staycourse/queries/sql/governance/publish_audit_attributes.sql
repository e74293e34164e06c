SELECT learner_key, code_module, code_presentation, gender, disability, imd_band, age_band, region, highest_education
FROM pseudonymous_registrations
WHERE in_population = 1
