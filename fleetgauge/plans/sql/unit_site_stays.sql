WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
r AS (SELECT c.equipment_uid, t.transfer_id, t.transfer_date, t.location_id FROM t
      JOIN fuel_containers c ON c.container_id = t.destination_container_id
      WHERE c.equipment_uid IS NOT NULL AND t.location_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(location_id) OVER w IS NULL OR lag(location_id) OVER w <> location_id THEN 1 ELSE 0 END AS new_stay
      FROM r WINDOW w AS (PARTITION BY equipment_uid ORDER BY transfer_date, transfer_id)),
n AS (SELECT *, sum(new_stay) OVER (PARTITION BY equipment_uid ORDER BY transfer_date, transfer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay_number FROM f)
SELECT equipment_uid, CAST(stay_number AS BIGINT) AS stay_number, min(location_id) AS location_id, min(transfer_date) AS stay_start,
  max(transfer_date) AS stay_end, count(*) AS fuellings FROM n GROUP BY 1, 2
