-- uses: long_readings
-- Every date of each user's calories range, with whether calories were read that day.
WITH cal AS (SELECT DISTINCT user_id, day FROM long_readings WHERE series = 'calories'),
r AS (SELECT user_id, min(day) AS first, max(day) AS last FROM cal GROUP BY user_id),
g AS (SELECT user_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM r)
SELECT g.user_id, g.day, cal.day IS NOT NULL AS has_calories
FROM g LEFT JOIN cal USING (user_id, day)
