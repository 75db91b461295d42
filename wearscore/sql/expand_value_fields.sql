-- uses: dedupe_readings, series_names
-- Multi-value readings as one named series per 'value*' key.
WITH e AS (
  SELECT r.reading_id, r.user_id, s.series AS base,
         CASE WHEN regexp_full_match(r.date_time,
                '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}))?(?:[+-]\d{2}:\d{2}|Z)?')
              THEN try_cast(regexp_extract(r.date_time, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                            coalesce(nullif(regexp_extract(r.date_time, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00')
                            AS TIMESTAMP) END AS ts,
         unnest(map_keys(r.value_fields)) AS k, unnest(map_values(r.value_fields)) AS txt
  FROM dedupe_readings r JOIN series_names s USING (metric)
  WHERE r.value_fields IS NOT NULL
)
SELECT reading_id, user_id, base || '_' || regexp_extract(k, '([^.]*)$', 1) AS series, ts,
       CASE WHEN regexp_full_match(regexp_replace(txt, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN CAST(regexp_replace(txt, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
FROM e
WHERE starts_with(k, 'value') AND ts IS NOT NULL
  AND (txt IS NULL OR regexp_full_match(regexp_replace(txt, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
       OR lower(regexp_replace(txt, '^\s+|\s+$', '', 'g')) = 'nan')
