-- uses: config_windows
-- alias: chosen_config = config_1
-- Gate record and flattened scaled vector under configuration 1.
SELECT user_id, n_days, first_day, latest_day, status, vector FROM config_windows
