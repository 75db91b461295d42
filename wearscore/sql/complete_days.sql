-- uses: config_complete_days
-- alias: chosen_config = config_1
-- Complete days under configuration 1.
SELECT user_id, day, features FROM config_complete_days
