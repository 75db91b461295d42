-- uses: long_readings
-- Daily max, min and mean of the calories and distance series.
SELECT user_id, series, day, max(value) AS max, min(value) AS min, avg(value) AS mean
FROM long_readings WHERE series IN ('calories', 'distance')
GROUP BY user_id, series, day
