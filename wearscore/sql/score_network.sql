-- uses: config_windows
-- alias: chosen_config = config_2
-- Every user's network score under configuration 2.
SELECT user_id, status, n_days, first_day, latest_day, fas FROM config_windows
