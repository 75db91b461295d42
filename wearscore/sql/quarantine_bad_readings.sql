-- uses: typed_readings
-- Readings of the seven scored series whose time or number cannot be read.
SELECT reading_id, user_id, metric, problem AS reason
FROM typed_readings
WHERE problem IS NOT NULL
  AND metric IN ('activities-calories', 'activities-distance', 'activities-steps',
                 'activities-minutesLightlyActive', 'activities-minutesFairlyActive',
                 'activities-minutesVeryActive', 'activities-minutesSedentary')
