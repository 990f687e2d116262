WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
)
SELECT transfer_id, CAST(len(list_filter(t.layers, lambda l: l.source_container_id = t.destination_container_id OR l.destination_container_id = t.destination_container_id)) AS BIGINT) AS layers, CAST(list_sum(list_transform(list_filter(t.layers, lambda l: l.source_container_id = t.destination_container_id OR l.destination_container_id = t.destination_container_id), lambda l: CASE WHEN l.destination_container_id = t.destination_container_id THEN l.unit_cost * l.quantity ELSE -(l.unit_cost * l.quantity) END)) AS DECIMAL(38,6)) AS cost FROM t WHERE len(list_filter(t.layers, lambda l: l.source_container_id = t.destination_container_id OR l.destination_container_id = t.destination_container_id)) > 0
