-- uses: expand_value_fields
-- Daily figures of multi-value series under their derived names.
SELECT user_id, series, CAST(ts AS DATE) AS day,
  CASE WHEN starts_with(series, 'calories_') OR starts_with(series, 'distance_') THEN max(value) END AS max,
  CASE WHEN starts_with(series, 'calories_') OR starts_with(series, 'distance_') THEN min(value) END AS min,
  CASE WHEN starts_with(series, 'calories_') OR starts_with(series, 'distance_') THEN avg(value) END AS mean,
  CASE WHEN NOT (starts_with(series, 'calories_') OR starts_with(series, 'distance_'))
       THEN first(value ORDER BY ts, reading_id) FILTER (WHERE value IS NOT NULL) END AS first
FROM expand_value_fields
GROUP BY user_id, series, CAST(ts AS DATE)
