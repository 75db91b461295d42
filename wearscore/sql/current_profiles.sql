-- The latest snapshot per user, ties broken by the greater profile id.
SELECT user_id, profile_id, captured_at, date_of_birth, gender_json, weight, height
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY captured_at DESC, profile_id DESC) AS rn FROM profiles)
WHERE rn = 1
