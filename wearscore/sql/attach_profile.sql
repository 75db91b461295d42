-- uses: fill_calendar, profile_features
-- Each user's profile values on every one of their calendar days.
SELECT c.user_id, c.day, p.age, p.gender, p.weight, p.height, p.bmi
FROM fill_calendar c LEFT JOIN profile_features p USING (user_id)
