WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
o AS (SELECT work_order_id, entity_id AS equipment_id FROM work_orders WHERE entity_type = 0),
costs AS (
  SELECT e.location_id, e.equipment_id, t.transfer_date AS booked,
    list_sum(list_transform(list_filter(t.layers, lambda l: l.source_container_id = t.destination_container_id OR l.destination_container_id = t.destination_container_id),
      lambda l: CASE WHEN l.destination_container_id = t.destination_container_id THEN l.unit_cost * l.quantity ELSE -(l.unit_cost * l.quantity) END)) AS fuel,
    0 AS parts, 0 AS labor
  FROM t JOIN fuel_containers c ON c.container_id = t.destination_container_id JOIN equipment e USING (equipment_uid)
  UNION ALL
  SELECT e.location_id, e.equipment_id, i.issued_at, 0,
    CAST(i.quantity * CAST(i.unit_price + CASE WHEN i.received_qty > 0 THEN CAST(i.line_tax / i.received_qty AS DECIMAL(38,6)) ELSE 0 END AS DECIMAL(38,6)) AS DECIMAL(38,6)), 0
  FROM part_issues i JOIN o USING (work_order_id) JOIN equipment e USING (equipment_id) WHERE i.receipt_line_id IS NOT NULL
  UNION ALL
  SELECT e.location_id, e.equipment_id, l.work_date, 0, 0,
    CAST(base_rate * (regular_hours + overtime_factor * overtime_hours + double_time_factor * double_time_hours) AS DECIMAL(38,6))
  FROM labor_entries l JOIN o USING (work_order_id) JOIN equipment e USING (equipment_id) WHERE NOT voided
),
monthly AS (
  SELECT location_id, equipment_id, CAST(date_trunc('month', booked) AS DATE) AS month, fuel, parts, labor
  FROM costs WHERE CAST(booked AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
),
sums AS (
  SELECT coalesce(nullif(concat_ws(', ', CASE WHEN grouping(location_id) = 0 THEN 'location_id' END, CASE WHEN grouping(equipment_id) = 0 THEN 'equipment_id' END,
      CASE WHEN grouping(month) = 0 THEN 'month' END), ''), 'all') AS level, location_id, equipment_id, month,
    CAST(coalesce(sum(fuel), 0) AS DECIMAL(38,6)) AS fuel_cost, CAST(coalesce(sum(parts), 0) AS DECIMAL(38,6)) AS parts_cost,
    CAST(coalesce(sum(labor), 0) AS DECIMAL(38,6)) AS labor_cost
  FROM monthly GROUP BY CUBE (location_id, equipment_id, month)
)
SELECT *, CAST(fuel_cost + parts_cost + labor_cost AS DECIMAL(38,6)) AS total_cost FROM sums
