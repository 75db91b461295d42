-- uses: config_windows
-- alias: chosen_config = valid_configs
-- Every user's score under every valid configuration.
SELECT config_id, user_id, status, n_days, first_day, latest_day, fas FROM config_windows
