WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
fuel AS (SELECT c.equipment_uid, sum(list_sum(list_transform(list_filter(t.layers, lambda l: l.source_container_id = t.destination_container_id OR l.destination_container_id = t.destination_container_id), lambda l: CASE WHEN l.destination_container_id = t.destination_container_id THEN l.unit_cost * l.quantity ELSE -(l.unit_cost * l.quantity) END))) AS fuel_cost FROM t
         JOIN fuel_containers c ON c.container_id = t.destination_container_id
         WHERE CAST(t.transfer_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
o AS (SELECT work_order_id, entity_id FROM work_orders WHERE entity_type = 0),
p AS (SELECT o.entity_id, sum(CAST(i.quantity * CAST(i.unit_price + CASE WHEN i.received_qty > 0 THEN CAST(i.line_tax / i.received_qty AS DECIMAL(38,6)) ELSE 0 END AS DECIMAL(38,6)) AS DECIMAL(38,6))) AS parts_cost
      FROM part_issues i JOIN o USING (work_order_id)
      WHERE i.receipt_line_id IS NOT NULL AND CAST(i.issued_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
l AS (SELECT o.entity_id, sum(CAST(base_rate * (regular_hours + overtime_factor * overtime_hours + double_time_factor * double_time_hours) AS DECIMAL(38,6))) AS labor_cost FROM labor_entries JOIN o USING (work_order_id)
      WHERE NOT voided AND CAST(work_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
r AS (SELECT e.equipment_id, CAST(coalesce(f.fuel_cost, 0) AS DECIMAL(38,6)) AS fuel_cost,
        CAST(coalesce(p.parts_cost, 0) AS DECIMAL(38,6)) AS parts_cost, CAST(coalesce(l.labor_cost, 0) AS DECIMAL(38,6)) AS labor_cost
      FROM equipment e LEFT JOIN fuel f USING (equipment_uid)
      LEFT JOIN p ON p.entity_id = e.equipment_id LEFT JOIN l ON l.entity_id = e.equipment_id)
SELECT *, CAST(fuel_cost + parts_cost + labor_cost AS DECIMAL(38,6)) AS total_cost FROM r
WHERE fuel_cost <> 0 OR parts_cost <> 0 OR labor_cost <> 0
