-- uses: config_windows
-- alias: chosen_config = config_1
-- Gate status of every user's window under configuration 1.
SELECT user_id, n_days, first_day, latest_day, status FROM config_windows
