WITH g AS (SELECT * FROM fuel_transfers WHERE transfer_id IS NOT NULL AND transfer_date IS NOT NULL
    AND destination_container_id IS NOT NULL AND quantity IS NOT NULL AND transfer_type BETWEEN 0 AND 4
    AND NOT coalesce(modified_at < transfer_date, false)
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1)
SELECT transfer_id, modified_at, transfer_date, destination_container_id, quantity FROM g
