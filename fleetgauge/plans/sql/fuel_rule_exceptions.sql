WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
r AS (SELECT t.*, c.capacity FROM t LEFT JOIN fuel_containers c ON c.container_id = t.destination_container_id)
SELECT transfer_id, 'Bad Meter Reading' AS problem, transfer_date, quantity, capacity FROM r
WHERE meter_reading_status >= 2 OR odometer_reading_status >= 2
UNION ALL
SELECT transfer_id, 'Overfuel', transfer_date, quantity, capacity FROM r WHERE quantity > capacity
