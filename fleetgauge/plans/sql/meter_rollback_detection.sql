WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
b AS (SELECT c.equipment_uid, t.* FROM t JOIN fuel_containers c ON c.container_id = t.destination_container_id WHERE c.is_burn_tank),
r AS (SELECT equipment_uid, 'odometer' AS meter, transfer_id, transfer_date, odometer_reading AS reading FROM b
      WHERE odometer_reading IS NOT NULL AND odometer_reading <> 0
      UNION ALL SELECT equipment_uid, 'hours', transfer_id, transfer_date, meter_reading FROM b
      WHERE meter_reading IS NOT NULL AND meter_reading <> 0),
d AS (SELECT *, lag(reading) OVER (PARTITION BY equipment_uid, meter ORDER BY transfer_date, transfer_id) AS previous_reading FROM r)
SELECT equipment_uid, meter, transfer_id, transfer_date, reading, previous_reading,
  CAST(previous_reading - reading AS DECIMAL(13,2)) AS drop FROM d WHERE reading < previous_reading
