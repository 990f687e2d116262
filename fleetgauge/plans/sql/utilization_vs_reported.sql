WITH ops AS (
  SELECT e.equipment_id,
         CASE WHEN rtrim(o.string_value) = '' THEN u.string_value ELSE o.string_value END AS operator
  FROM equipment e
  LEFT JOIN equipment_fields o ON o.entity_id = e.equipment_id AND NOT o.is_deleted
       AND upper(rtrim(o.field_name)) = 'OPERATOR'
  LEFT JOIN equipment_fields u ON u.entity_id = e.equipment_id AND NOT u.is_deleted
       AND upper(rtrim(u.field_name)) = 'UNASSIGNED DESCRIPTION'
),
active AS (SELECT * FROM equipment WHERE NOT is_deleted),
meter AS (
  SELECT l.equipment_id, a.name, l.logged_at, l.reading FROM unit_log l JOIN active a USING (equipment_id)
  WHERE l.entry_kind = 'METER'
),
dd AS (SELECT DISTINCT name, logged_at, reading FROM meter),
d AS (
  SELECT *, lag(reading) OVER w AS prev, row_number() OVER w AS rn FROM dd
  WINDOW w AS (PARTITION BY name ORDER BY reading ASC NULLS FIRST, logged_at)
),
deltas AS (SELECT name, logged_at, reading, CASE WHEN reading IS NULL THEN NULL WHEN rn = 1 THEN 0 WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0 ELSE reading - prev END AS delta FROM d),
reported AS (
  SELECT equipment_id, sum(hours) AS reported FROM unit_log
  WHERE entry_kind = 'HOURS' AND CAST(logged_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY equipment_id
),
t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
fuel AS (
  SELECT a.equipment_id, sum(t.quantity) AS fuel_consumed
  FROM t JOIN fuel_containers c ON c.container_id = t.destination_container_id
  JOIN active a ON a.equipment_uid = c.equipment_uid
  WHERE CAST(t.transfer_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY a.equipment_id
),
units AS (
  SELECT e.equipment_id, e.name, substr(concat_ws('', e.model_year || ' ', e.make || ' ', e.model || ' ', e.description || ' '), 1, 120) AS description, o.operator
  FROM active e LEFT JOIN ops o USING (equipment_id)
),
inp AS (
  SELECT DISTINCT equipment_id, logged_at, reading FROM meter
  WHERE CAST(logged_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
),
rows AS (
  SELECT DISTINCT u.name, u.operator, u.description,
         CAST(coalesce(r.reported, 0) AS DECIMAL(38,2)) AS reported, f.fuel_consumed,
         i.logged_at, i.reading, d.delta
  FROM inp i JOIN units u USING (equipment_id)
  LEFT JOIN reported r USING (equipment_id)
  LEFT JOIN fuel f USING (equipment_id)
  LEFT JOIN deltas d ON d.name IS NOT DISTINCT FROM u.name AND d.logged_at = i.logged_at
       AND d.reading IS NOT DISTINCT FROM i.reading
),
g AS (
  SELECT name, operator, description, reported, fuel_consumed, sum(delta) AS utilization
  FROM rows GROUP BY name, operator, description, reported, fuel_consumed
)
SELECT name, operator, description, reported, CAST(utilization AS DECIMAL(38,2)) AS utilization,
       CAST(fuel_consumed AS DECIMAL(38,2)) AS fuel_consumed,
       CASE WHEN utilization IS NULL OR utilization = 0 OR fuel_consumed IS NULL THEN 0.0
            ELSE CAST(fuel_consumed AS DOUBLE) / CAST(utilization AS DOUBLE) END AS gph
FROM g ORDER BY name, operator, description
