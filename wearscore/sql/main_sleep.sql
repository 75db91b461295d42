-- The lowest-id main sleep log of each user and date, with the count of main logs.
WITH m AS (
  SELECT *, CASE WHEN regexp_full_match(date_of_sleep, '\d{4}-\d{2}-\d{2}') THEN try_cast(date_of_sleep AS DATE) END AS day
  FROM sleep_logs WHERE is_main_sleep
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY log_id) AS rn,
         count(*) OVER (PARTITION BY user_id, day) AS n
  FROM m WHERE day IS NOT NULL
)
SELECT user_id, day, log_id, minutes_asleep, minutes_awake, efficiency, duration_ms,
       CAST(n AS INTEGER) AS n_main,
       levels.summary.deep.minutes AS levels_summary_deep_minutes,
       levels.summary.light.minutes AS levels_summary_light_minutes,
       levels.summary.rem.minutes AS levels_summary_rem_minutes,
       levels.summary.wake.minutes AS levels_summary_wake_minutes
FROM r WHERE rn = 1
