SELECT l.line_id AS line_id, work_order_id, entity_type, entity_id, status_id, status_date, l.item_code_id AS item_code_id,
  l.item_code AS item_code, l.work_code AS work_code, l.is_deleted AS is_deleted, coalesce(entity_type IN (0, 1, 2), false) AS valid_entity
FROM (SELECT *, unnest(lines) AS l FROM work_orders)
