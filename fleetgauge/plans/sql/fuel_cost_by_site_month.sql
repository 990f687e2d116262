WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
)
SELECT t.location_id, s.name AS site, CAST(date_trunc('month', t.transfer_date) AS DATE) AS month, count(*) AS fuellings,
  CAST(sum(t.quantity) AS DECIMAL(38,2)) AS gallons, CAST(sum(list_sum(list_transform(list_filter(t.layers, lambda l: l.source_container_id = t.destination_container_id OR l.destination_container_id = t.destination_container_id), lambda l: CASE WHEN l.destination_container_id = t.destination_container_id THEN l.unit_cost * l.quantity ELSE -(l.unit_cost * l.quantity) END))) AS DECIMAL(38,6)) AS cost, count(DISTINCT c.equipment_uid) AS units
FROM t JOIN fuel_containers c ON c.container_id = t.destination_container_id LEFT JOIN sites s ON s.site_id = t.location_id
WHERE c.is_burn_tank AND t.transfer_type IN (0, 1) GROUP BY 1, 2, 3
