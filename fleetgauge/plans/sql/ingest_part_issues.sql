WITH g AS (SELECT receipt_line_id, count(DISTINCT (receipt_id, invoice_number, reference_number, received_qty, line_tax, receipt_deleted)) AS v,
    count(*) AS issues, any_value(receipt_id) AS receipt_id, any_value(invoice_number) AS invoice_number, any_value(reference_number) AS reference_number,
    any_value(received_qty) AS received_qty, any_value(line_tax) AS line_tax, any_value(receipt_deleted) AS receipt_deleted
  FROM part_issues WHERE receipt_line_id IS NOT NULL GROUP BY 1)
SELECT receipt_line_id, receipt_id, invoice_number, reference_number, received_qty, line_tax, receipt_deleted, issues FROM g WHERE v = 1
