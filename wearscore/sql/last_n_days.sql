-- uses: config_last_n
-- alias: chosen_config = config_1
-- The last N complete days of each user under configuration 1.
SELECT user_id, day, day_rank, features FROM config_last_n
