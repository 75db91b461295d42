-- Every user id of the four data tables.
SELECT DISTINCT user_id FROM (
  SELECT user_id FROM activity_readings UNION ALL SELECT user_id FROM heart_days
  UNION ALL SELECT user_id FROM sleep_logs UNION ALL SELECT user_id FROM profiles)
WHERE user_id IS NOT NULL
