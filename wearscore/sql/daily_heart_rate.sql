-- uses: heart_objects
-- One row per user and date from the lowest-id day object with samples.
SELECT user_id, day, heart_day_id, heart_rate_bpm_min, heart_rate_bpm_max, heart_rate_bpm_mean,
       CASE WHEN resting_present THEN CASE WHEN isnan(resting_heart_rate) THEN NULL ELSE resting_heart_rate END
            ELSE heart_rate_bpm_min END AS resting_heart_rate,
       NOT resting_present AS resting_imputed
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY heart_day_id) AS rn FROM heart_objects)
WHERE rn = 1
