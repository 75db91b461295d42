-- One column per leaf of each log's level summary; the level list stays whole.
SELECT log_id,
  levels.summary.deep.count AS levels_summary_deep_count,
  levels.summary.deep.minutes AS levels_summary_deep_minutes,
  levels.summary.deep.thirtyDayAvgMinutes AS levels_summary_deep_thirtyDayAvgMinutes,
  levels.summary.light.count AS levels_summary_light_count,
  levels.summary.light.minutes AS levels_summary_light_minutes,
  levels.summary.light.thirtyDayAvgMinutes AS levels_summary_light_thirtyDayAvgMinutes,
  levels.summary.rem.count AS levels_summary_rem_count,
  levels.summary.rem.minutes AS levels_summary_rem_minutes,
  levels.summary.rem.thirtyDayAvgMinutes AS levels_summary_rem_thirtyDayAvgMinutes,
  levels.summary.wake.count AS levels_summary_wake_count,
  levels.summary.wake.minutes AS levels_summary_wake_minutes,
  levels.summary.wake.thirtyDayAvgMinutes AS levels_summary_wake_thirtyDayAvgMinutes,
  levels.summary.asleep.count AS levels_summary_asleep_count,
  levels.summary.asleep.minutes AS levels_summary_asleep_minutes,
  levels.summary.restless.count AS levels_summary_restless_count,
  levels.summary.restless.minutes AS levels_summary_restless_minutes,
  levels.summary.awake.count AS levels_summary_awake_count,
  levels.summary.awake.minutes AS levels_summary_awake_minutes,
  levels.data AS levels_data
FROM sleep_logs
