-- uses: long_readings
-- Daily total of the once-a-day series.
SELECT user_id, series, day, sum(value) AS total
FROM long_readings WHERE series NOT IN ('calories', 'distance')
GROUP BY user_id, series, day
