SELECT DISTINCT transfer_id, modified_at, transfer_date, transfer_type, destination_container_id, quantity,
  CAST(date_trunc('month', transfer_date) AS DATE) AS transfer_month
FROM (SELECT DISTINCT * FROM fuel_transfers WHERE transfer_id IS NOT NULL AND transfer_date IS NOT NULL
    AND destination_container_id IS NOT NULL AND quantity IS NOT NULL AND transfer_type BETWEEN 0 AND 4
    AND NOT coalesce(modified_at < transfer_date, false))
