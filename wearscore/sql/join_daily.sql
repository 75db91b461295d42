-- uses: fill_calendar, daily_stats, daily_first, daily_heart_rate, main_sleep
-- Series, heart and sleep summaries left-joined onto each user's calories days.
SELECT c.user_id, c.day,
  cal.max AS calories_max, cal.min AS calories_min, cal.mean AS calories_mean,
  dis.max AS distance_max, dis.min AS distance_min, dis.mean AS distance_mean,
  st.first AS steps, la.first AS lightly_active_minutes, ma.first AS moderately_active_minutes,
  va.first AS very_active_minutes, se.first AS sedentary_minutes,
  h.resting_heart_rate, h.heart_rate_bpm_min, h.heart_rate_bpm_max, h.heart_rate_bpm_mean,
  CAST(s.minutes_asleep AS DOUBLE) AS minutes_asleep, CAST(s.efficiency AS DOUBLE) AS efficiency,
  CAST(s.levels_summary_deep_minutes AS DOUBLE) AS levels_summary_deep_minutes,
  CAST(s.levels_summary_light_minutes AS DOUBLE) AS levels_summary_light_minutes,
  CAST(s.levels_summary_rem_minutes AS DOUBLE) AS levels_summary_rem_minutes,
  CAST(s.levels_summary_wake_minutes AS DOUBLE) AS levels_summary_wake_minutes
FROM fill_calendar c
LEFT JOIN daily_stats cal ON cal.user_id = c.user_id AND cal.day = c.day AND cal.series = 'calories'
LEFT JOIN daily_stats dis ON dis.user_id = c.user_id AND dis.day = c.day AND dis.series = 'distance'
LEFT JOIN daily_first st ON st.user_id = c.user_id AND st.day = c.day AND st.series = 'steps'
LEFT JOIN daily_first la ON la.user_id = c.user_id AND la.day = c.day AND la.series = 'lightly_active_minutes'
LEFT JOIN daily_first ma ON ma.user_id = c.user_id AND ma.day = c.day AND ma.series = 'moderately_active_minutes'
LEFT JOIN daily_first va ON va.user_id = c.user_id AND va.day = c.day AND va.series = 'very_active_minutes'
LEFT JOIN daily_first se ON se.user_id = c.user_id AND se.day = c.day AND se.series = 'sedentary_minutes'
LEFT JOIN daily_heart_rate h ON h.user_id = c.user_id AND h.day = c.day
LEFT JOIN main_sleep s ON s.user_id = c.user_id AND s.day = c.day
