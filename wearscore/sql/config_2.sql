-- The stored network configuration 2.
SELECT * FROM model_configs WHERE config_id = 2
