WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
readings AS (
  SELECT c.equipment_uid, m.meter, t.transfer_id, t.transfer_date, m.reading
  FROM t JOIN fuel_containers c ON c.container_id = t.destination_container_id,
    LATERAL (VALUES ('odometer', t.odometer_reading), ('hours', t.meter_reading)) m(meter, reading)
  WHERE c.is_burn_tank AND c.equipment_uid IS NOT NULL AND m.reading <> 0
),
near AS (
  SELECT *, lag(reading) OVER w AS before, lag(reading, 2) OVER w AS earlier, lead(reading) OVER w AS next FROM readings
  WINDOW w AS (PARTITION BY equipment_uid, meter ORDER BY transfer_date, transfer_id)
),
found AS (
  SELECT *, CASE WHEN before > 2 * earlier THEN earlier ELSE before END AS old_reading FROM near
  WHERE 2 * reading < before AND 2 * reading < earlier AND 2 * next < before AND 2 * next < earlier
)
SELECT equipment_uid, meter, row_number() OVER w AS replacement_number, transfer_id, transfer_date AS replaced_at,
       old_reading, reading AS new_reading, sum(old_reading - reading) OVER w AS "offset"
FROM found WINDOW w AS (PARTITION BY equipment_uid, meter ORDER BY transfer_date, transfer_id)
