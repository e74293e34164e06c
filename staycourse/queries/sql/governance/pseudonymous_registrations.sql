SELECT learner_key, i.* FROM integrate_registrations i JOIN learner_keys USING (id_student) WHERE salt_cycle = 1
