-- uses: dedupe_readings
-- Every distinct reading with its parsed time, parsed number and problem code.
WITH base AS (
  SELECT reading_id, user_id, metric, date_time, value, value_fields,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS v_trim,
         CASE WHEN regexp_full_match(date_time,
                '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}))?(?:[+-]\d{2}:\d{2}|Z)?')
              THEN try_cast(regexp_extract(date_time, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                            coalesce(nullif(regexp_extract(date_time, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00')
                            AS TIMESTAMP) END AS ts
  FROM dedupe_readings
), checked AS (
  SELECT *,
    (value IS NOT NULL AND NOT (regexp_full_match(v_trim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR lower(v_trim) = 'nan'))
    OR (value_fields IS NOT NULL AND len(list_filter(map_values(value_fields), lambda x:
          x IS NOT NULL AND NOT (regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                 OR lower(regexp_replace(x, '^\s+|\s+$', '', 'g')) = 'nan'))) > 0) AS bad_number
  FROM base
)
SELECT reading_id, user_id, metric, ts, CAST(ts AS DATE) AS day,
       CASE WHEN value_fields IS NULL AND regexp_full_match(v_trim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN CAST(v_trim AS DOUBLE) END AS value,
       CASE WHEN date_time IS NOT NULL AND ts IS NULL THEN 'bad_time'
            WHEN date_time IS NOT NULL AND bad_number THEN 'bad_value' END AS problem,
       date_time
FROM checked
