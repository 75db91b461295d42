-- uses: join_daily, profile_features
-- The full daily feature table.
SELECT j.*, p.age, p.gender, p.weight, p.height, p.bmi
FROM join_daily j LEFT JOIN profile_features p USING (user_id)
