-- uses: config_windows, chosen_config
-- alias: chosen_config = valid_configs
-- Each score beside the one with a single feature at its centre.
WITH each AS (
  SELECT w.config_id, w.user_id, w.fas, w.vector, c.*  EXCLUDE (config_id),
    unnest(generate_series(0, len(c.features) - 1)) AS position
  FROM config_windows w JOIN chosen_config c ON c.config_id = w.config_id WHERE w.status = 'ok'
), centred AS (
  SELECT *, len(vector) AS width, list_transform(generate_series(1, len(vector)), lambda k:
      CASE WHEN (k - 1) % len(features) = position THEN 0.0 ELSE vector[k] END) AS v
  FROM each
)
SELECT config_id, user_id, CAST(position AS INTEGER) AS position, features[position + 1] AS feature, fas,
  bias + CASE WHEN model_kind = 'mlp' THEN list_sum(list_transform(generate_series(1, len(hidden_bias)), lambda j:
      weights[j] * greatest(0.0, hidden_bias[j] + list_sum(list_transform(generate_series(1, width), lambda i:
          hidden_weights[(j - 1) * width + i] * v[i])))))
    ELSE list_sum(list_transform(generate_series(1, width), lambda i: weights[i] * v[i])) END AS fas_at_center
FROM centred
