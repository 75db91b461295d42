-- uses: check_model_configs
-- Every configuration that passes its checks.
SELECT m.* FROM model_configs m JOIN check_model_configs c USING (config_id) WHERE c.valid
