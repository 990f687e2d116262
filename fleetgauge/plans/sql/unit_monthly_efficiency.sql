WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
r AS (SELECT c.equipment_uid, CAST(date_trunc('month', t.transfer_date) AS DATE) AS month, t.quantity,
        CASE WHEN t.odometer_reading IS NOT NULL AND t.odometer_reading <> 0 AND t.odometer_reading_status IN (0, 1) THEN t.odometer_reading END AS rd
      FROM t JOIN fuel_containers c ON c.container_id = t.destination_container_id WHERE c.is_burn_tank AND t.transfer_type IN (0, 1) AND upper(rtrim(t.fluid_code)) IN ('ON-ROAD', 'UNLEADED')),
g AS (SELECT equipment_uid, month, CAST(sum(quantity) AS DECIMAL(38,2)) AS gallons, count(rd) AS readings, max(rd) - min(rd) AS span FROM r GROUP BY 1, 2)
SELECT equipment_uid, month, gallons, readings, CAST(CASE WHEN readings >= 2 THEN span END AS DECIMAL(13,2)) AS miles,
  CASE WHEN readings >= 2 AND gallons > 0 THEN CAST(span AS DOUBLE) / CAST(gallons AS DOUBLE) END AS mpg
FROM g
