-- uses: config_complete_days, chosen_config, backfill_score_history
-- alias: chosen_config = config_1
-- Unbroken runs of scores of 22 or more in the score history.
WITH marked AS (
  SELECT *, status = 'ok' AND fas >= 22 AS fatigued, day = max(day) OVER (PARTITION BY user_id) AS latest FROM backfill_score_history
), runs AS (
  SELECT *, count(*) FILTER (NOT coalesce(fatigued, false)) OVER (PARTITION BY user_id ORDER BY day) AS run FROM marked
)
SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*) AS scored_days, avg(fas) AS mean_fas, max(fas) AS peak_fas,
       arg_max(day, (fas, -epoch(day))) AS peak_day, bool_or(latest) AS ongoing
FROM runs WHERE fatigued GROUP BY user_id, run
