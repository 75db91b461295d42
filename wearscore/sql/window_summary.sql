-- uses: config_last_n, chosen_config
-- alias: chosen_config = config_1
-- Day count, first and latest day and staleness cutoff of each window.
SELECT w.user_id, CAST(count(*) AS INTEGER) AS n_days, min(w.day) AS first_day, max(w.day) AS latest_day,
       CAST(max(w.day) - any_value(c.max_data_staleness) AS DATE) AS cutoff
FROM config_last_n w JOIN chosen_config c USING (config_id)
GROUP BY w.user_id
