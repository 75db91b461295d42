-- Upload metric keys and their daily-table series names.
SELECT * FROM (VALUES
  ('activities-calories', 'calories'),
  ('activities-distance', 'distance'),
  ('activities-steps', 'steps'),
  ('activities-minutesLightlyActive', 'lightly_active_minutes'),
  ('activities-minutesFairlyActive', 'moderately_active_minutes'),
  ('activities-minutesVeryActive', 'very_active_minutes'),
  ('activities-minutesSedentary', 'sedentary_minutes')) AS t(metric, series)
