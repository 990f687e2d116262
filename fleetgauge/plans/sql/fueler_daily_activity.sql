WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
)
SELECT t.employee_id, CAST(t.transfer_date AS DATE) AS date, count(*) AS transfers, CAST(sum(t.quantity) AS DECIMAL(38,2)) AS gallons,
  count(DISTINCT c.equipment_uid) AS units, min(t.transfer_date) AS first_at, max(t.transfer_date) AS last_at
FROM t LEFT JOIN fuel_containers c ON c.container_id = t.destination_container_id AND c.equipment_uid IS NOT NULL
WHERE t.employee_id IS NOT NULL GROUP BY 1, 2
