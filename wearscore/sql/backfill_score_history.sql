-- uses: config_complete_days, chosen_config
-- alias: chosen_config = config_1
-- The score each user would have had on each complete day, from the N complete days up to it.
WITH d AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.user_id ORDER BY d.day) AS rn,
    list_transform(generate_series(1, len(d.features)), lambda i: (d.features[i] - c.center[i]) / c.scale[i]) AS scaled
  FROM config_complete_days d JOIN chosen_config c USING (config_id)
), w AS (
  SELECT a.user_id, a.day, CAST(count(*) AS INTEGER) AS n_days, min(b.day) AS first_day,
         flatten(list(b.scaled ORDER BY b.day)) AS v
  FROM d a JOIN d b ON a.user_id = b.user_id AND b.rn <= a.rn
   AND b.rn > a.rn - (SELECT window_size FROM chosen_config)
  GROUP BY a.user_id, a.day
), g AS (
  SELECT w.*, c.weights, c.bias, c.window_size * len(c.features) AS width,
    CASE WHEN w.n_days < c.window_size THEN 'too_few_days'
         WHEN date_diff('day', w.first_day, w.day) > c.max_data_staleness THEN 'stale_window' ELSE 'ok' END AS status
  FROM w, chosen_config c
)
SELECT user_id, day, n_days, first_day, status,
  CASE WHEN status = 'ok' THEN bias + list_sum(list_transform(generate_series(1, width), lambda i: weights[i] * v[i])) END AS fas
FROM g
