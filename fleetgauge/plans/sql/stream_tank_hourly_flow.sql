WITH g AS (SELECT * FROM fuel_transfers WHERE transfer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1),
legs AS (SELECT source_container_id AS container_id, date_trunc('hour', transfer_date) AS hour, quantity, true AS out FROM g WHERE source_container_id IS NOT NULL
         UNION ALL SELECT destination_container_id, date_trunc('hour', transfer_date), quantity, false FROM g WHERE destination_container_id IS NOT NULL)
SELECT container_id, hour, CAST(coalesce(sum(quantity) FILTER (WHERE out), 0) AS DECIMAL(38,2)) AS outflow,
  CAST(coalesce(sum(quantity) FILTER (WHERE NOT out), 0) AS DECIMAL(38,2)) AS inflow FROM legs GROUP BY 1, 2
