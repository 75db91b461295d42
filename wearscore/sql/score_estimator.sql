-- uses: config_windows
-- alias: chosen_config = config_1
-- Linear score of each accepted window under configuration 1.
SELECT user_id, latest_day, fas FROM config_windows WHERE status = 'ok'
