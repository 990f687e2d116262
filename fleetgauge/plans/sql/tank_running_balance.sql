WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
legs AS (SELECT transfer_id, transfer_date, source_container_id AS container_id, -quantity AS signed FROM t WHERE source_container_id IS NOT NULL
         UNION ALL SELECT transfer_id, transfer_date, destination_container_id, quantity FROM t),
c AS (SELECT container_id, transfer_id, transfer_date, CAST(sum(signed) AS DECIMAL(38,2)) AS change FROM legs
      WHERE container_id IN (SELECT container_id FROM fuel_containers WHERE NOT is_burn_tank) GROUP BY 1, 2, 3)
SELECT container_id, transfer_id, transfer_date, change,
  CAST(sum(change) OVER (PARTITION BY container_id ORDER BY transfer_date, transfer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS balance
FROM c
