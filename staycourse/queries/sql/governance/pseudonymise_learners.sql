SELECT salt_cycle, learner_key, source_rows FROM learner_keys
