-- Taxes divide as doubles here; 1e-9 lifts exact halves that fall just short, so that they round up.
WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
jobs AS (SELECT site_id, code FROM sites WHERE site_kind = 'JOB' AND code IS NOT NULL),
orders AS (SELECT w.work_order_id, j.code FROM work_orders w JOIN jobs j ON j.site_id = w.entity_id WHERE w.entity_type = 1),
parts AS (
  SELECT l.name AS job_code, date_trunc('month', t.transfer_date) AS month, t.quantity AS gallons,
         list_sum([x.unit_cost * x.quantity * CASE WHEN x.destination_container_id = t.destination_container_id THEN 1 ELSE -1 END
                   for x in t.layers if x.destination_container_id = t.destination_container_id
                                     OR x.source_container_id = t.destination_container_id]) AS fuel,
         0 AS parts, 0 AS labor
  FROM t JOIN fuel_containers c ON c.container_id = t.destination_container_id AND c.is_burn_tank
  JOIN sites l ON l.site_id = t.location_id AND l.site_kind = 'LOCATION'
  WHERE t.transfer_type IN (0, 1) AND l.name IN (SELECT code FROM jobs)
  UNION ALL
  SELECT o.code, date_trunc('month', p.issued_at), 0, 0,
         p.quantity * p.unit_price + CASE WHEN p.received_qty > 0 THEN p.quantity * p.line_tax / p.received_qty ELSE 0 END, 0
  FROM part_issues p JOIN orders o USING (work_order_id) WHERE p.receipt_line_id IS NOT NULL
  UNION ALL
  SELECT o.code, date_trunc('month', e.work_date), 0, 0, 0,
         e.base_rate * (e.regular_hours + e.overtime_factor * e.overtime_hours + e.double_time_factor * e.double_time_hours)
  FROM labor_entries e JOIN orders o USING (work_order_id) WHERE NOT e.voided
)
SELECT job_code, CAST(month AS DATE) AS month, sum(gallons), round(coalesce(sum(fuel), 0), 4) AS fuel_cost,
       round(coalesce(sum(parts), 0) + 1e-9, 4) AS parts_cost, round(coalesce(sum(labor), 0), 4) AS labor_cost,
       fuel_cost + parts_cost + labor_cost AS total_cost
FROM parts GROUP BY ALL
