-- uses: config_features, chosen_config
-- alias: chosen_config = valid_configs
-- Weekly figures of each scaled feature under every valid configuration.
WITH each AS (
  SELECT config_id, day, features, unnest(generate_series(1, len(features))) AS i FROM config_features
), scaled AS (
  SELECT e.config_id, CAST(e.i - 1 AS INTEGER) AS position, c.features[e.i] AS feature,
    CAST(date_trunc('week', e.day) AS DATE) AS week_start,
    CASE WHEN NOT isnan(e.features[e.i]) THEN (e.features[e.i] - c.center[e.i]) / c.scale[e.i] END AS x
  FROM each e JOIN chosen_config c USING (config_id)
)
SELECT config_id, position, feature, week_start, count(*) AS user_days, count(x) AS filled_days,
  avg(x) AS scaled_mean, stddev_pop(x) AS scaled_stddev, min(x) AS scaled_min, max(x) AS scaled_max
FROM scaled GROUP BY config_id, position, feature, week_start
