WITH versions AS (
  SELECT DISTINCT ON (transfer_id, modified_at) *,
    CASE WHEN transfer_type IN (0, 1) AND destination_container_id IN (SELECT container_id FROM fuel_containers WHERE is_burn_tank) THEN 1 ELSE 0 END AS counts
  FROM fuel_transfers
), priced AS (
  SELECT v.*, c.equipment_uid, coalesce(list_sum(list_transform(layers, lambda l: l.unit_cost * l.quantity * CASE
      WHEN l.destination_container_id = v.destination_container_id THEN 1 WHEN l.source_container_id = v.destination_container_id THEN -1 ELSE 0 END)), 0) AS cost,
    lead(modified_at) OVER (PARTITION BY transfer_id ORDER BY modified_at) AS replaced_at
  FROM versions v LEFT JOIN fuel_containers c ON c.container_id = v.destination_container_id
), postings AS (
  SELECT equipment_uid, transfer_date, modified_at AS posted_at, quantity, cost FROM priced WHERE counts = 1
  UNION ALL SELECT equipment_uid, transfer_date, replaced_at, -quantity, -cost FROM priced WHERE counts = 1 AND replaced_at IS NOT NULL
)
SELECT equipment_uid, date_trunc('month', transfer_date)::date, date_trunc('month', posted_at)::date, sum(quantity), sum(cost)
FROM postings GROUP BY ALL
