WITH d AS (
  SELECT entry_id, equipment_id, logged_at, reading, lag(reading) OVER w AS previous_reading, row_number() OVER w AS rn
  FROM unit_log WHERE entry_kind = 'METER'
  WINDOW w AS (PARTITION BY equipment_id ORDER BY reading ASC NULLS FIRST, logged_at, entry_id)
)
SELECT entry_id, equipment_id, logged_at, reading, previous_reading,
  CAST(CASE WHEN reading IS NULL THEN NULL WHEN rn = 1 THEN 0 WHEN previous_reading IS NULL THEN NULL WHEN previous_reading = 0 THEN 0 ELSE reading - previous_reading END AS DECIMAL(13,2)) AS delta FROM d
