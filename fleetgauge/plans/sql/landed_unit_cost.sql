SELECT issue_id, work_order_id, part_id, receipt_line_id, receipt_deleted, unit_price,
  CASE WHEN received_qty > 0 THEN CAST(line_tax / received_qty AS DECIMAL(38,6)) ELSE CAST(0 AS DECIMAL(38,6)) END AS unit_tax,
  CAST(unit_price + CASE WHEN received_qty > 0 THEN CAST(line_tax / received_qty AS DECIMAL(38,6)) ELSE 0 END AS DECIMAL(38,6)) AS landed_cost
FROM part_issues WHERE receipt_line_id IS NOT NULL
