-- The stored scoring configuration 1.
SELECT * FROM model_configs WHERE config_id = 1
