WITH i AS (
  SELECT p.*, e.accounting_code,
         CASE WHEN p.received_qty > 0 THEN p.line_tax / p.received_qty END AS unit_tax
  FROM part_issues p JOIN work_orders w USING (work_order_id)
  JOIN equipment e ON e.equipment_id = w.entity_id
  WHERE p.receipt_line_id IS NOT NULL AND p.receipt_deleted = false AND p.part_deleted = false
    AND upper(rtrim(p.stock_location)) = 'MAIN'
    AND CAST(p.issued_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND NOT e.is_deleted AND e.accounting_code BETWEEN '0900' AND '9999'
),
g AS (
  SELECT accounting_code AS vehicle, work_order_id, issued_at AS date, part_number, substr(part_name, 1, 80) AS part_name,
         stock_location AS location, CAST(trunc(sum(quantity)) AS INTEGER) AS quantity, max(unit_price) AS unit_price,
         arg_max(CAST(line_tax * 10000 AS HUGEINT), unit_tax) AS tax_parts, arg_max(CAST(received_qty * 100 AS HUGEINT), unit_tax) AS received
  FROM i GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT vehicle, work_order_id, date, part_number, part_name, location, quantity, unit_price,
  tax, CAST(unit_price * quantity AS DECIMAL(38,4)) AS subtotal, CAST(tax + unit_price * quantity AS DECIMAL(38,4)) AS total
FROM (SELECT *, CAST(CAST(coalesce(sign(tax_parts * quantity) * ((200 * abs(tax_parts * quantity) + received) // (2 * received)), 0)
                          AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS tax FROM g) ORDER BY vehicle, work_order_id, part_number
