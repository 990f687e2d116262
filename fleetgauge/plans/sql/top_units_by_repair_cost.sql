WITH o AS (SELECT work_order_id, entity_id FROM work_orders
           WHERE entity_type = 0 AND CAST(opened_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
p AS (SELECT work_order_id, sum(CAST(quantity * CAST(unit_price + CASE WHEN received_qty > 0 THEN CAST(line_tax / received_qty AS DECIMAL(38,6)) ELSE 0 END AS DECIMAL(38,6)) AS DECIMAL(38,6))) AS pc FROM part_issues
      WHERE receipt_line_id IS NOT NULL AND work_order_id IN (SELECT work_order_id FROM o) GROUP BY 1),
l AS (SELECT work_order_id, sum(CAST(base_rate * (regular_hours + overtime_factor * overtime_hours + double_time_factor * double_time_hours) AS DECIMAL(38,6))) AS lc FROM labor_entries
      WHERE NOT voided AND work_order_id IN (SELECT work_order_id FROM o) GROUP BY 1),
u AS (SELECT o.entity_id AS equipment_id, count(*) AS orders,
        CAST(sum(coalesce(p.pc, 0) + coalesce(l.lc, 0)) AS DECIMAL(38,6)) AS repair_cost
      FROM o LEFT JOIN p USING (work_order_id) LEFT JOIN l USING (work_order_id) GROUP BY 1),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY repair_cost DESC, equipment_id) AS INTEGER) AS rank FROM u)
SELECT k.rank, k.equipment_id, e.accounting_code, k.orders, k.repair_cost
FROM k LEFT JOIN equipment e USING (equipment_id) WHERE k.rank <= 20 ORDER BY rank
