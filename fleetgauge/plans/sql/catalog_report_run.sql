WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
units AS (
  SELECT e.equipment_uid, e.accounting_code AS vehicle, substr(concat_ws('', e.model_year || ' ', e.make || ' ', e.model || ' ', e.description || ' '), 1, 120) AS vehicle_description FROM equipment e
  WHERE e.accounting_code BETWEEN '1400' AND '9552'
    AND e.equipment_id IN (SELECT equipment_id FROM unit_log WHERE entry_kind = 'METER')
),
f AS (
  SELECT u.vehicle, u.vehicle_description, l.name AS location, CAST(t.transfer_date AS DATE) AS d
  FROM t JOIN fuel_containers c ON c.container_id = t.destination_container_id
  JOIN units u ON u.equipment_uid = c.equipment_uid
  JOIN sites l ON l.site_id = t.location_id AND l.site_kind = 'LOCATION'
  WHERE CAST(t.transfer_date AS DATE) <= DATE '2025-06-30' 
),
g AS (SELECT vehicle, vehicle_description, location, max(d) AS date FROM f GROUP BY 1, 2, 3)
SELECT g.vehicle, g.vehicle_description, g.date, g.location, j.description AS job_description
FROM g LEFT JOIN sites j ON j.site_kind = 'JOB' AND j.code = g.location
ORDER BY g.vehicle, g.date
