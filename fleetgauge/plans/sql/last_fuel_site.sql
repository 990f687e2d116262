WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
)
SELECT c.equipment_uid, t.location_id, max(CAST(t.transfer_date AS DATE)) AS last_date, count(*) AS fuellings
FROM t JOIN fuel_containers c ON c.container_id = t.destination_container_id
WHERE t.location_id IS NOT NULL AND c.equipment_uid IS NOT NULL AND CAST(t.transfer_date AS DATE) <= DATE '2025-12-31'
GROUP BY 1, 2
