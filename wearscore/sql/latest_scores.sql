-- uses: config_windows
-- alias: chosen_config = config_1
-- Every user's latest score under configuration 1, or the reason there is none.
SELECT user_id, status, n_days, first_day, latest_day, fas FROM config_windows
