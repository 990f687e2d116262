WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
r AS (
  SELECT t.*, d.code AS to_container, d.capacity, s.code AS from_container
  FROM t LEFT JOIN fuel_containers d ON d.container_id = t.destination_container_id
  LEFT JOIN fuel_containers s ON s.container_id = t.source_container_id
  WHERE CAST(t.transfer_date AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
),
b AS (
  SELECT *, 'Bad Meter Reading' AS problem FROM r WHERE meter_reading_status >= 2 OR odometer_reading_status >= 2
  UNION ALL
  SELECT *, 'Overfuel' AS problem FROM r WHERE quantity > capacity
)
SELECT transfer_id,
  CASE WHEN problem = 'Overfuel' THEN fueler_first_name || ' ' || fueler_last_name || coalesce(vendor_name, '')
       ELSE fueler_first_name || ' ' || fueler_last_name END AS fueler,
  strftime(transfer_date, '%m/%d/%Y') AS date, from_container, to_container, quantity, meter_reading,
  meter_reading_date, odometer_reading, odometer_reading_date, problem
FROM b ORDER BY date, fueler
