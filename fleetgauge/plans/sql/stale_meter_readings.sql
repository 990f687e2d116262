WITH units AS (SELECT * FROM equipment e WHERE NOT is_deleted AND EXISTS (
    SELECT 1 FROM fuel_containers c WHERE c.equipment_uid = e.equipment_uid
      AND ((c.is_burn_tank AND e.meter_true_hours > 0) OR (e.odometer_true_miles > 0 AND NOT c.is_deleted)))),
g AS (
  SELECT e.accounting_code AS vehicle, concat_ws('', e.description || ' ', e.make || ' ', e.model || ' ', e.model_year || ' ') AS description,
    max(greatest(e.meter_true_hours, e.odometer_true_miles)) AS reading,
    max(date_trunc('minute', greatest(e.meter_reading_at, e.odometer_reading_at) + INTERVAL 30 SECOND)) AS last_reading_date
  FROM units e GROUP BY 1, 2
)
SELECT vehicle, description, CAST(CAST(NULLIF(reading, 0) AS DECIMAL(38,2)) AS VARCHAR) AS reading,
       CAST(last_reading_date AS TIMESTAMP) AS last_reading_date
FROM g WHERE last_reading_date IS NULL OR last_reading_date <= TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 3 MONTH
ORDER BY vehicle
