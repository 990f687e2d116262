WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
)
SELECT transfer_id, modified_at, transfer_date, transfer_type, fluid_code, source_container_id, destination_container_id, quantity,
  meter_reading, odometer_reading, employee_id, location_id FROM t
