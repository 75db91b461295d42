-- Day objects that carry at least one sample.
SELECT heart_day_id, user_id, summary_date, resting_heart_rate, resting_present,
       CAST(len(samples) AS INTEGER) AS n_samples
FROM heart_days WHERE len(samples) > 0
