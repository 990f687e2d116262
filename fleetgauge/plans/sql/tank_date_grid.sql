WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
)
SELECT c.container_id, d.date FROM fuel_containers c CROSS JOIN (SELECT DISTINCT CAST(transfer_date AS DATE) AS date FROM t) d
WHERE NOT c.is_deleted
