WITH ops AS (
  SELECT entity_id AS equipment_id,
         CASE WHEN rtrim(o.string_value) = '' THEN u.string_value ELSE o.string_value END AS operator
  FROM equipment_fields o
  LEFT JOIN (SELECT DISTINCT entity_id AS unit, string_value FROM equipment_fields
             WHERE NOT is_deleted AND upper(rtrim(field_name)) = 'UNASSIGNED DESCRIPTION') u
       ON u.unit = o.entity_id AND rtrim(o.string_value) = ''
  WHERE NOT o.is_deleted AND upper(rtrim(o.field_name)) = 'OPERATOR'
),
trans AS (SELECT entity_id AS equipment_id, string_value AS transmission FROM equipment_fields
          WHERE NOT is_deleted AND upper(rtrim(field_name)) = 'TRANSMISSION')
SELECT e.equipment_id, e.accounting_code AS vehicle, e.model_year AS year, e.description, e.make, e.model,
  CASE WHEN e.serial_no IS NULL OR rtrim(e.serial_no) = '' THEN e.vin ELSE e.serial_no END AS serial_number,
  e.engine_make AS engine, tr.transmission, o.operator,
  CASE WHEN e.meter_hours = 0 THEN e.odometer_true_miles ELSE e.meter_hours END AS current_meter,
  CASE WHEN e.meter_true_hours = 0 THEN e.odometer_true_miles ELSE e.meter_true_hours END AS life_meter
FROM equipment e LEFT JOIN trans tr USING (equipment_id) LEFT JOIN ops o USING (equipment_id)
WHERE NOT e.is_deleted AND e.accounting_code BETWEEN '0900' AND '9999'
ORDER BY e.name
