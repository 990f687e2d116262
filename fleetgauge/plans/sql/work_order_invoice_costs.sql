WITH o AS (
  SELECT w.work_order_id, e.name AS entity_name FROM work_orders w LEFT JOIN equipment e ON e.equipment_id = w.entity_id
  WHERE w.entity_type = 0 AND w.work_order_id > 0
    AND w.status_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
),
r AS (SELECT DISTINCT i.work_order_id, o.entity_name, i.invoice_number, i.part_number, CAST(unit_price + CASE WHEN received_qty > 0 THEN CAST(line_tax / received_qty AS DECIMAL(38,6)) ELSE 0 END AS DECIMAL(38,6)) AS part_cost
      FROM part_issues i JOIN o USING (work_order_id)
      WHERE i.receipt_line_id IS NOT NULL AND i.invoice_number IS NOT NULL AND rtrim(i.invoice_number) <> ''),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY work_order_id ORDER BY invoice_number ASC NULLS FIRST,
        part_number ASC NULLS FIRST, part_cost ASC NULLS FIRST, entity_name ASC NULLS FIRST) AS INTEGER) AS rn FROM r)
SELECT work_order_id AS order_key, rn AS row_number, CASE WHEN rn = 1 THEN work_order_id END AS work_order_id,
  entity_name, invoice_number, part_number, part_cost
FROM n ORDER BY order_key, row_number
