WITH services AS (
  SELECT w.entity_id AS equipment_id, max(w.status_date) AS last_service_at
  FROM work_orders w, LATERAL (SELECT unnest(w.lines) AS line) x
  WHERE w.status_id = 2 AND w.entity_type = 0 AND w.status_date <= TIMESTAMP '2025-12-31'
    AND NOT x.line.is_deleted AND upper(trim(x.line.item_code)) IN ('PM-A', 'PM-B')
  GROUP BY ALL
),
readings AS (
  SELECT * FROM unit_log WHERE entry_kind = 'METER' AND reading <> 0 AND logged_at <= TIMESTAMP '2025-12-31'
),
rows AS (
  SELECT e.equipment_id, s.last_service_at,
    (SELECT r.reading FROM readings r WHERE r.equipment_id = e.equipment_id AND r.logged_at <= s.last_service_at
     ORDER BY r.logged_at DESC, r.entry_id DESC LIMIT 1) AS service_reading,
    (SELECT r.reading FROM readings r WHERE r.equipment_id = e.equipment_id
     ORDER BY r.logged_at DESC, r.entry_id DESC LIMIT 1) AS latest_reading
  FROM equipment e LEFT JOIN services s USING (equipment_id) WHERE NOT e.is_deleted AND len(e.pm_parts) > 0
)
SELECT equipment_id, last_service_at, date_sub('day', last_service_at, TIMESTAMP '2025-12-31') AS days,
       service_reading, latest_reading, latest_reading - service_reading AS usage
FROM rows
