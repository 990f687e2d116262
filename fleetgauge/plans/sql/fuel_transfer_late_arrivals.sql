WITH v AS (SELECT DISTINCT transfer_id, modified_at, transfer_date FROM fuel_transfers),
f AS (SELECT *, min(modified_at) OVER (PARTITION BY transfer_id) AS first_version FROM v)
SELECT transfer_id, modified_at, transfer_date,
  CAST((epoch_us(modified_at) - epoch_us(transfer_date)) // 3600000000 AS BIGINT) AS hours_late, modified_at > first_version AS is_correction
FROM f WHERE modified_at > transfer_date + INTERVAL 72 HOUR
