-- uses: config_features, config_windows, chosen_config
-- alias: chosen_config = valid_configs
-- Days and people that each data source keeps from being scored, from one window per person and left-out source.
WITH parts AS (
  SELECT config_id, unnest(range(1, len(features) + 1)) AS i, unnest(list_transform(features, lambda f: replace(f, '.', '_'))) AS f FROM chosen_config
), sources AS (
  SELECT config_id, list(i) AS own, CASE
      WHEN f LIKE 'calories%' THEN 'calories' WHEN f LIKE 'distance%' THEN 'distance' WHEN f LIKE '%heart_rate%' THEN 'heart'
      WHEN f LIKE 'levels%' OR f IN ('minutes_asleep', 'efficiency') THEN 'sleep'
      WHEN f IN ('age', 'gender', 'weight', 'height', 'bmi') THEN 'profile' ELSE f END AS source
  FROM parts GROUP BY config_id, source
), days AS (
  SELECT s.config_id, s.source, d.user_id, d.day,
    len(list_filter(range(1, len(d.features) + 1), lambda i: list_contains(s.own, i) AND coalesce(isnan(d.features[i]), true))) > 0 AS blocked,
    len(list_filter(range(1, len(d.features) + 1), lambda i: NOT list_contains(s.own, i) AND coalesce(isnan(d.features[i]), true))) > 0 AS other
  FROM sources s JOIN config_features d USING (config_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY config_id, source, user_id ORDER BY day DESC) AS rk FROM days WHERE NOT other
), people AS (
  SELECT w.config_id, s.source, w.user_id, w.status = 'ok' AS ok, coalesce(r.ok, false) AS then_ok
  FROM config_windows w JOIN sources s USING (config_id) LEFT JOIN (
    SELECT r.config_id, r.source, r.user_id,
      count(*) >= any_value(c.window_size) AND date_diff('day', min(day), max(day)) <= any_value(c.max_data_staleness) AS ok
    FROM ranked r JOIN chosen_config c USING (config_id) WHERE rk <= c.window_size GROUP BY ALL
  ) r ON r.config_id = w.config_id AND r.user_id = w.user_id AND r.source = s.source
)
SELECT s.config_id, s.source, (SELECT count(*) FROM days d WHERE d.config_id = s.config_id AND d.source = s.source AND blocked AND NOT other) AS blocked_days,
  count(*) FILTER (ok) AS users_ok, count(*) FILTER (then_ok AND NOT ok) AS users_gained, count(*) FILTER (ok AND NOT then_ok) AS users_lost
FROM sources s LEFT JOIN people p USING (config_id, source) GROUP BY s.config_id, s.source
