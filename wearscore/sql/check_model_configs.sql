-- Problem codes of each configuration; valid when there are none.
WITH known AS (
  SELECT ['calories_max', 'calories_min', 'calories_mean', 'distance_max', 'distance_min', 'distance_mean',
          'steps', 'lightly_active_minutes', 'moderately_active_minutes', 'very_active_minutes',
          'sedentary_minutes', 'resting_heart_rate', 'heart_rate_bpm_min', 'heart_rate_bpm_max',
          'heart_rate_bpm_mean', 'minutes_asleep', 'efficiency', 'levels_summary_deep_minutes',
          'levels_summary_light_minutes', 'levels_summary_rem_minutes', 'levels_summary_wake_minutes',
          'age', 'gender', 'weight', 'height', 'bmi'] AS cols
), p AS (
  SELECT m.config_id,
    list_concat(
      list_transform(list_filter(m.features, lambda f: NOT list_contains(k.cols, replace(f, '.', '_'))),
                     lambda f: 'unknown_feature:' || f),
      CASE WHEN len(m.center) <> len(m.features) THEN ['center_length'] ELSE [] END,
      CASE WHEN len(m.scale) <> len(m.features) THEN ['scale_length'] ELSE [] END,
      CASE WHEN list_contains(m.scale, 0.0) THEN ['zero_scale'] ELSE [] END,
      CASE WHEN m.window_size < 1 THEN ['window_size'] ELSE [] END,
      CASE WHEN m.max_data_staleness < 0 THEN ['staleness'] ELSE [] END,
      CASE WHEN m.model_kind = 'mlp' THEN
             CASE WHEN m.hidden_bias IS NULL OR len(m.weights) <> len(m.hidden_bias) THEN ['weights_length'] ELSE [] END
           ELSE CASE WHEN len(m.weights) <> m.window_size * len(m.features) THEN ['weights_length'] ELSE [] END END,
      CASE WHEN m.model_kind = 'mlp' AND (m.hidden_weights IS NULL OR m.hidden_bias IS NULL
             OR len(m.hidden_weights) <> len(m.hidden_bias) * m.window_size * len(m.features))
           THEN ['hidden_length'] ELSE [] END) AS codes
  FROM model_configs m, known k
)
SELECT config_id, list_sort(codes) AS problems, len(codes) = 0 AS valid FROM p
