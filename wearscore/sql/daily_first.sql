-- uses: long_readings
-- First non-missing value of the day, by time then reading id.
SELECT user_id, series, day,
       first(value ORDER BY ts, seq) FILTER (WHERE value IS NOT NULL) AS first
FROM long_readings
WHERE series NOT IN ('calories', 'distance')
GROUP BY user_id, series, day
