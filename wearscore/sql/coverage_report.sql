-- uses: all_users, fill_calendar, daily_heart_rate, main_sleep, complete_days
-- alias: chosen_config = config_1
-- Per-user coverage of each source and complete days under configuration 1.
SELECT u.user_id,
  (SELECT count(*) FROM fill_calendar f WHERE f.user_id = u.user_id) AS calendar_days,
  (SELECT count(*) FROM daily_heart_rate h WHERE h.user_id = u.user_id) AS heart_days,
  (SELECT count(*) FROM main_sleep s WHERE s.user_id = u.user_id) AS sleep_days,
  (SELECT count(*) FROM complete_days c WHERE c.user_id = u.user_id) AS complete_days,
  u.user_id IN (SELECT user_id FROM profiles) AS has_profile
FROM all_users u
