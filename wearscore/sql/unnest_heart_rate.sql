-- One row per intraday sample of day objects with a readable date and samples.
WITH h AS (
  SELECT heart_day_id, user_id,
         CASE WHEN regexp_full_match(summary_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(summary_date AS DATE) END AS day,
         samples
  FROM heart_days
)
SELECT heart_day_id, user_id, day,
       CAST(generate_subscripts(samples, 1) - 1 AS INTEGER) AS pos,
       unnest(samples).time AS time, unnest(samples).value AS bpm
FROM h WHERE day IS NOT NULL AND len(samples) > 0
