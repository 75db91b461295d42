-- uses: cast_readings, series_names
-- Typed readings of the seven series in long form.
SELECT c.user_id, s.series, c.day, c.ts, c.reading_id AS seq, c.value
FROM cast_readings c JOIN series_names s USING (metric)
