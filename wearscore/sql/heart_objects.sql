-- Per day object with samples and a readable date: sample min, max and mean.
WITH h AS (
  SELECT heart_day_id, user_id,
         CASE WHEN regexp_full_match(summary_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(summary_date AS DATE) END AS day,
         resting_heart_rate, resting_present,
         list_filter(list_transform(samples, lambda s: CASE WHEN isnan(s.value) THEN NULL ELSE s.value END),
                     lambda x: x IS NOT NULL) AS vals
  FROM heart_days WHERE len(samples) > 0
)
SELECT heart_day_id, user_id, day, resting_heart_rate, resting_present,
       list_min(vals) AS heart_rate_bpm_min, list_max(vals) AS heart_rate_bpm_max,
       CASE WHEN len(vals) > 0 THEN list_sum(vals) / len(vals) END AS heart_rate_bpm_mean
FROM h WHERE day IS NOT NULL
