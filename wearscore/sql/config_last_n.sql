-- uses: config_complete_days, chosen_config
-- The N latest complete days of each user, with scaled features.
SELECT d.config_id, d.user_id, d.day, CAST(d.rk AS INTEGER) AS day_rank, d.features,
  list_transform(generate_series(1, len(d.features)), lambda i: (d.features[i] - c.center[i]) / c.scale[i]) AS scaled
FROM (SELECT *, row_number() OVER (PARTITION BY config_id, user_id ORDER BY day DESC) AS rk FROM config_complete_days) d
JOIN chosen_config c USING (config_id)
WHERE d.rk <= c.window_size
