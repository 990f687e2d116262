WITH x AS (
  SELECT w.work_order_id, w.status_id, l FROM work_orders w, unnest(w.lines) AS u(l)
)
SELECT work_order_id, l.line_id AS line_id,
  CASE status_id WHEN 1 THEN 'Open' WHEN 2 THEN 'Closed' WHEN 8 THEN 'PM' END AS status,
  CAST(NULL AS BIGINT) AS item_code_id, CAST(NULL AS VARCHAR) AS item_code, l.work_code AS work_code, l.is_deleted AS is_deleted
FROM x WHERE l IS NULL OR l.item_code_id IS NULL
UNION ALL
SELECT work_order_id, NULL, CASE status_id WHEN 1 THEN 'Open' WHEN 2 THEN 'Closed' WHEN 8 THEN 'PM' END,
  NULL, NULL, NULL, NULL
FROM work_orders WHERE lines IS NULL OR len(lines) = 0
ORDER BY work_order_id
