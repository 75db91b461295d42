-- uses: typed_readings
-- Typed readings: readable time, readable or missing number.
SELECT reading_id, user_id, metric, ts, day, value
FROM typed_readings WHERE date_time IS NOT NULL AND problem IS NULL
