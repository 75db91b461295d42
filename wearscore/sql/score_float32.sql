-- uses: config_windows
-- alias: chosen_config = config_1
-- Single-precision linear score of each accepted window under configuration 1.
SELECT user_id, latest_day, fas32 AS fas FROM config_windows WHERE status = 'ok'
