WITH names AS (
  SELECT 0 AS entity_type, equipment_id AS entity_id, name AS entity_name FROM equipment
  UNION ALL SELECT 1, site_id, code FROM sites WHERE site_kind = 'JOB'
  UNION ALL SELECT 2, site_id, name FROM sites WHERE site_kind = 'SHOP'
)
SELECT w.work_order_id, w.entity_type, w.entity_id, n.entity_name
FROM work_orders w LEFT JOIN names n ON n.entity_type = w.entity_type AND n.entity_id = w.entity_id
