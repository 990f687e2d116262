WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
legs AS (SELECT transfer_id, source_container_id AS container_id, CAST(transfer_date AS DATE) AS date, quantity, 'out' AS side FROM t WHERE source_container_id IS NOT NULL
         UNION ALL SELECT transfer_id, destination_container_id, CAST(transfer_date AS DATE), quantity, 'in' FROM t)
SELECT container_id, date, CAST(coalesce(sum(quantity) FILTER (WHERE side = 'out'), 0) AS DECIMAL(38,2)) AS outflow,
  CAST(coalesce(sum(quantity) FILTER (WHERE side = 'in'), 0) AS DECIMAL(38,2)) AS inflow, count(DISTINCT transfer_id) AS transfers
FROM legs GROUP BY 1, 2
