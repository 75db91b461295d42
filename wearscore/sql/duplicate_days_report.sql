-- uses: main_sleep, heart_objects, long_readings
-- Dates where a once-a-day source has two or more records.
SELECT * FROM (
  SELECT user_id, day, 'main_sleep' AS source, CAST(n_main AS BIGINT) AS n FROM main_sleep
  UNION ALL
  SELECT user_id, day, 'heart_day', count(*) FROM heart_objects GROUP BY user_id, day
  UNION ALL
  SELECT user_id, day, series, count(*) FROM long_readings
  WHERE series NOT IN ('calories', 'distance') GROUP BY user_id, day, series
) WHERE n >= 2
