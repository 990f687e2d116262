WITH sub AS (SELECT DISTINCT entity_id AS equipment_id FROM equipment_fields
         WHERE NOT is_deleted AND upper(rtrim(field_name)) = 'SUBCONTRACTOR' AND bool_value),
so AS (SELECT w.work_order_id, e.name AS entity_name, substr(w.description, 1, 80) AS work_done
       FROM work_orders w LEFT JOIN equipment e ON e.equipment_id = w.entity_id
       WHERE w.entity_type = 0 AND w.entity_id IN (SELECT equipment_id FROM sub)),
rc AS (SELECT transaction_issue_id AS issue_id, CAST(unit_price + CASE WHEN received_qty > 0 THEN CAST(line_tax / received_qty AS DECIMAL(38,6)) ELSE 0 END AS DECIMAL(38,6)) AS landed FROM part_issues
       WHERE receipt_line_id IS NOT NULL AND receipt_deleted = false),
codes AS (SELECT DISTINCT l.item_code_id FROM work_orders w, unnest(w.lines) AS u(l) WHERE l.is_deleted = false),
pr AS (
  SELECT DISTINCT i.issue_id, i.work_order_id, i.issued_at, substr(i.part_name, 1, 80) AS part_name, i.part_number,
    substr(i.part_description, 1, 80) AS part_description, i.quantity, rc.landed
  FROM part_issues i JOIN rc USING (issue_id)
  WHERE i.work_order_id > 0 AND i.issued_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
    AND i.item_code_id IN (SELECT item_code_id FROM codes)
),
s AS (SELECT work_order_id, issued_at, part_name, part_number, part_description, landed, quantity, sum(quantity) AS tq
      FROM pr GROUP BY ALL),
r AS (SELECT DISTINCT so.entity_name, s.work_order_id, s.issued_at AS date_utilized, so.work_done, s.part_name, s.part_number,
        s.part_description, CAST(s.tq AS DECIMAL(38,2)) AS quantity, s.landed AS unit_price,
        CAST(s.landed * s.tq AS DECIMAL(38,6)) AS parts_cost
      FROM s JOIN so USING (work_order_id)),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY entity_name ORDER BY work_order_id ASC NULLS FIRST, date_utilized ASC NULLS FIRST,
        work_done ASC NULLS FIRST, part_name ASC NULLS FIRST, part_number ASC NULLS FIRST, part_description ASC NULLS FIRST,
        quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, parts_cost ASC NULLS FIRST) AS INTEGER) AS rn FROM r)
SELECT entity_name AS entity_key, rn AS row_number, CASE WHEN rn = 1 THEN entity_name END AS entity_name,
  work_order_id, date_utilized, work_done, part_name, part_number, part_description, quantity, unit_price, parts_cost
FROM n ORDER BY entity_key NULLS FIRST, row_number
