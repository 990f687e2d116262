WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
)
SELECT a.destination_container_id, a.transfer_id AS transfer_id_a, b.transfer_id AS transfer_id_b, a.quantity,
  CAST(abs(epoch_us(a.transfer_date) - epoch_us(b.transfer_date)) // 1000000 AS BIGINT) AS seconds_apart
FROM t a JOIN t b ON a.destination_container_id = b.destination_container_id AND a.quantity = b.quantity
  AND a.transfer_id < b.transfer_id AND abs(epoch_us(a.transfer_date) - epoch_us(b.transfer_date)) <= 600000000
