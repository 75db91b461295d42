-- uses: config_last_n, chosen_config, all_users
-- Gate status, flattened vector and score of every user under each chosen configuration.
WITH w AS (
  SELECT config_id, user_id, CAST(count(*) AS INTEGER) AS n_days, min(day) AS first_day, max(day) AS latest_day,
         flatten(list(scaled ORDER BY day)) AS v
  FROM config_last_n GROUP BY config_id, user_id
), g AS (
  SELECT c.config_id, u.user_id, coalesce(w.n_days, 0) AS n_days, w.first_day, w.latest_day, w.v,
    CASE WHEN coalesce(w.n_days, 0) < c.window_size THEN 'too_few_days'
         WHEN date_diff('day', w.first_day, w.latest_day) > c.max_data_staleness THEN 'stale_window'
         ELSE 'ok' END AS status,
    c.model_kind, c.weights, c.bias, c.hidden_weights, c.hidden_bias, c.window_size * len(c.features) AS width
  FROM chosen_config c CROSS JOIN all_users u
  LEFT JOIN w ON w.user_id = u.user_id AND w.config_id = c.config_id
)
SELECT config_id, user_id, n_days, first_day, latest_day, status,
  CASE WHEN status = 'ok' THEN v END AS vector,
  CASE WHEN status <> 'ok' THEN NULL
       WHEN model_kind = 'mlp' THEN bias + list_sum(list_transform(generate_series(1, len(hidden_bias)), lambda j:
            weights[j] * greatest(0.0, hidden_bias[j] + list_sum(list_transform(generate_series(1, width), lambda i:
                hidden_weights[(j - 1) * width + i] * v[i])))))
       ELSE bias + list_sum(list_transform(generate_series(1, width), lambda i: weights[i] * v[i])) END AS fas,
  CASE WHEN status = 'ok' AND model_kind <> 'mlp' THEN
       CAST(CAST(bias AS FLOAT) + list_sum(list_transform(generate_series(1, width), lambda i:
            CAST(weights[i] AS FLOAT) * CAST(v[i] AS FLOAT))) AS FLOAT) END AS fas32
FROM g
