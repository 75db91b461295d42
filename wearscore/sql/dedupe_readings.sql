-- One row per distinct reading_id; copies are identical, so any copy will do.
SELECT * EXCLUDE (_copy) FROM (
  SELECT *, row_number() OVER (PARTITION BY reading_id) AS _copy FROM activity_readings
) WHERE _copy = 1
