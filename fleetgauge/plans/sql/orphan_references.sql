WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
rel(relation, refs, orphans) AS (
  SELECT 'field_entity', count(*), count(*) FILTER (WHERE entity_id NOT IN (SELECT equipment_id FROM equipment)) FROM equipment_fields WHERE entity_id IS NOT NULL
  UNION ALL SELECT 'tank_owner', count(*), count(*) FILTER (WHERE equipment_uid NOT IN (SELECT equipment_uid FROM equipment WHERE equipment_uid IS NOT NULL)) FROM fuel_containers WHERE equipment_uid IS NOT NULL
  UNION ALL SELECT 'transfer_destination', count(*), count(*) FILTER (WHERE destination_container_id NOT IN (SELECT container_id FROM fuel_containers)) FROM t WHERE destination_container_id IS NOT NULL
  UNION ALL SELECT 'transfer_source', count(*), count(*) FILTER (WHERE source_container_id NOT IN (SELECT container_id FROM fuel_containers)) FROM t WHERE source_container_id IS NOT NULL
  UNION ALL SELECT 'transfer_site', count(*), count(*) FILTER (WHERE location_id NOT IN (SELECT site_id FROM sites)) FROM t WHERE location_id IS NOT NULL
  UNION ALL SELECT 'log_unit', count(*), count(*) FILTER (WHERE equipment_id NOT IN (SELECT equipment_id FROM equipment)) FROM unit_log WHERE equipment_id IS NOT NULL
  UNION ALL SELECT 'order_entity', count(*), count(*) FILTER (WHERE NOT (
      (entity_type = 0 AND entity_id IN (SELECT equipment_id FROM equipment))
      OR (entity_type = 1 AND entity_id IN (SELECT site_id FROM sites WHERE site_kind = 'JOB'))
      OR (entity_type = 2 AND entity_id IN (SELECT site_id FROM sites WHERE site_kind = 'SHOP'))) OR entity_type IS NULL) FROM work_orders WHERE entity_id IS NOT NULL
  UNION ALL SELECT 'labor_order', count(*), count(*) FILTER (WHERE work_order_id NOT IN (SELECT work_order_id FROM work_orders)) FROM labor_entries WHERE work_order_id IS NOT NULL
  UNION ALL SELECT 'issue_order', count(*), count(*) FILTER (WHERE work_order_id NOT IN (SELECT work_order_id FROM work_orders)) FROM part_issues WHERE work_order_id > 0
)
SELECT relation, refs AS "references", orphans FROM rel
