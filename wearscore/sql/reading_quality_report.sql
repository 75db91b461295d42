-- uses: quarantine_bad_readings, daily_heart_rate, duplicate_days_report
-- Per-user counts of data-quality issues.
SELECT * FROM (
  SELECT user_id, reason AS issue, count(*) AS n FROM quarantine_bad_readings GROUP BY user_id, reason
  UNION ALL
  SELECT user_id, 'repeated_delivery', CAST(count(*) - count(DISTINCT reading_id) AS BIGINT)
  FROM activity_readings GROUP BY user_id
  UNION ALL
  SELECT user_id, 'resting_imputed', count(*) FROM daily_heart_rate WHERE resting_imputed GROUP BY user_id
  UNION ALL
  SELECT user_id, 'repeated_' || source, count(*) FROM duplicate_days_report
  WHERE source IN ('main_sleep', 'heart_day') GROUP BY user_id, source
  UNION ALL
  SELECT DISTINCT user_id, 'no_profile', CAST(1 AS BIGINT) FROM activity_readings
  WHERE user_id NOT IN (SELECT user_id FROM profiles)
) WHERE n >= 1
