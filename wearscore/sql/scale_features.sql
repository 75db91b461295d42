-- uses: config_last_n
-- alias: chosen_config = config_1
-- Scaled features of each windowed day under configuration 1.
SELECT user_id, day, scaled FROM config_last_n
