WITH o AS (
  SELECT * FROM work_orders WHERE entity_type = 0
    AND status_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
),
p AS (SELECT work_order_id, sum(CAST(unit_price + CASE WHEN received_qty > 0 THEN CAST(line_tax / received_qty AS DECIMAL(38,6)) ELSE 0 END AS DECIMAL(38,6))) AS parts_cost FROM part_issues
      WHERE receipt_line_id IS NOT NULL AND work_order_id > 0 GROUP BY 1),
l AS (SELECT work_order_id, sum(CAST(base_rate * (regular_hours + overtime_factor * overtime_hours + double_time_factor * double_time_hours) AS DECIMAL(38,6))) AS labor_cost FROM labor_entries WHERE NOT voided GROUP BY 1)
SELECT o.work_order_id, e.name AS entity_name,
  CAST(coalesce(p.parts_cost, 0) AS DECIMAL(38,6)) AS parts_cost, CAST(coalesce(l.labor_cost, 0) AS DECIMAL(38,6)) AS labor_cost,
  CAST(coalesce(p.parts_cost, 0) + coalesce(l.labor_cost, 0) AS DECIMAL(38,6)) AS total_cost
FROM o LEFT JOIN p USING (work_order_id) LEFT JOIN l USING (work_order_id)
LEFT JOIN equipment e ON e.equipment_id = o.entity_id
ORDER BY o.work_order_id
