-- uses: config_windows, chosen_config
-- alias: chosen_config = config_1
-- Users per outcome under configuration 1, and those exactly at the staleness limit.
SELECT w.status, count(*) AS users,
       count(*) FILTER (WHERE w.status = 'ok' AND date_diff('day', w.first_day, w.latest_day) = c.max_data_staleness) AS at_limit
FROM config_windows w JOIN chosen_config c USING (config_id)
GROUP BY w.status
