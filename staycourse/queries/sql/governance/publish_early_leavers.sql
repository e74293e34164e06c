SELECT learner_key, code_module, code_presentation, num_of_prev_attempts, studied_credits, date_registration,
       date_registration_missing, date_unregistration
FROM pseudonymous_registrations
WHERE date_unregistration <= 30
