-- uses: config_complete_days, config_last_n, chosen_config
-- alias: chosen_config = config_1
-- Share of everyone's earlier values below each recent value, plus half of those equal to it.
WITH every AS (
  SELECT d.user_id, d.day, l.day IS NULL AS earlier, unnest(range(len(d.features))) AS position, unnest(d.features) AS value
  FROM config_complete_days d LEFT JOIN config_last_n l ON l.user_id = d.user_id AND l.day = d.day
), places AS (
  SELECT r.position, r.value, (count(*) FILTER (e.value < r.value) + count(*) FILTER (e.value = r.value) / 2) / nullif(count(e.value), 0) AS place
  FROM (SELECT DISTINCT position, value FROM every WHERE NOT earlier) r LEFT JOIN every e ON e.position = r.position AND e.earlier
  GROUP BY r.position, r.value
)
SELECT user_id, day, CAST(position AS INTEGER) AS position, (SELECT features FROM chosen_config)[position + 1] AS feature, value, place
FROM every JOIN places USING (position, value) WHERE NOT earlier
