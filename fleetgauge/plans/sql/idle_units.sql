WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
fuel AS (SELECT c.equipment_uid, max(t.transfer_date) AS last_fuel_at FROM t
         JOIN fuel_containers c ON c.container_id = t.destination_container_id
         WHERE c.equipment_uid IS NOT NULL AND t.transfer_date <= TIMESTAMP '2025-12-31 00:00:00' GROUP BY 1),
logs AS (SELECT equipment_id, max(logged_at) AS last_log_at FROM unit_log
         WHERE logged_at <= TIMESTAMP '2025-12-31 00:00:00' GROUP BY 1),
u AS (SELECT e.equipment_id, e.accounting_code, f.last_fuel_at, g.last_log_at,
             greatest(f.last_fuel_at, g.last_log_at) AS last_seen
      FROM equipment e LEFT JOIN fuel f USING (equipment_uid) LEFT JOIN logs g USING (equipment_id)
      WHERE NOT e.is_deleted)
SELECT equipment_id, accounting_code, last_fuel_at, last_log_at,
  CAST(trunc(epoch_us(TIMESTAMP '2025-12-31 00:00:00') - epoch_us(last_seen)) // 86400000000 AS BIGINT) AS days_idle
FROM u WHERE last_seen IS NULL OR last_seen < TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 1440 HOUR
