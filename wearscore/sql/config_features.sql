-- uses: daily_features, chosen_config
-- The configured features of each day, per chosen configuration.
SELECT c.config_id, d.user_id, d.day,
  list_transform(c.features, lambda name: CASE replace(name, '.', '_')
    WHEN 'calories_max' THEN d.calories_max WHEN 'calories_min' THEN d.calories_min
    WHEN 'calories_mean' THEN d.calories_mean WHEN 'distance_max' THEN d.distance_max
    WHEN 'distance_min' THEN d.distance_min WHEN 'distance_mean' THEN d.distance_mean
    WHEN 'steps' THEN d.steps WHEN 'lightly_active_minutes' THEN d.lightly_active_minutes
    WHEN 'moderately_active_minutes' THEN d.moderately_active_minutes
    WHEN 'very_active_minutes' THEN d.very_active_minutes WHEN 'sedentary_minutes' THEN d.sedentary_minutes
    WHEN 'resting_heart_rate' THEN d.resting_heart_rate WHEN 'heart_rate_bpm_min' THEN d.heart_rate_bpm_min
    WHEN 'heart_rate_bpm_max' THEN d.heart_rate_bpm_max WHEN 'heart_rate_bpm_mean' THEN d.heart_rate_bpm_mean
    WHEN 'minutes_asleep' THEN d.minutes_asleep WHEN 'efficiency' THEN d.efficiency
    WHEN 'levels_summary_deep_minutes' THEN d.levels_summary_deep_minutes
    WHEN 'levels_summary_light_minutes' THEN d.levels_summary_light_minutes
    WHEN 'levels_summary_rem_minutes' THEN d.levels_summary_rem_minutes
    WHEN 'levels_summary_wake_minutes' THEN d.levels_summary_wake_minutes
    WHEN 'age' THEN CAST(d.age + (c.as_of_year - 2026) AS DOUBLE) WHEN 'gender' THEN CAST(d.gender AS DOUBLE)
    WHEN 'weight' THEN d.weight WHEN 'height' THEN d.height WHEN 'bmi' THEN d.bmi END) AS features
FROM daily_features d, chosen_config c
