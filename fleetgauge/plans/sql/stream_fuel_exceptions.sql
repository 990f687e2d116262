WITH r AS (SELECT t.*, c.capacity FROM fuel_transfers t LEFT JOIN fuel_containers c ON c.container_id = t.destination_container_id),
b AS (SELECT transfer_id, 'Bad Meter Reading' AS problem, modified_at, quantity FROM r WHERE meter_reading_status >= 2 OR odometer_reading_status >= 2
      UNION ALL SELECT transfer_id, 'Overfuel', modified_at, quantity FROM r WHERE quantity > capacity)
SELECT transfer_id, problem, modified_at AS first_version, quantity FROM b
QUALIFY row_number() OVER (PARTITION BY transfer_id, problem ORDER BY modified_at) = 1
