WITH fitted AS (
  SELECT DISTINCT equipment_id, upper(trim(model)) AS model, part_id, issued_at::date AS fitted_on
  FROM part_issues JOIN work_orders USING (work_order_id) JOIN equipment ON equipment_id = entity_id
  WHERE quantity > 0 AND entity_type = 0 AND issued_at::date <= DATE '2025-12-31'
), lives AS (
  SELECT *, lead(fitted_on) OVER (PARTITION BY equipment_id, part_id ORDER BY fitted_on) AS next_on FROM fitted
), used AS (
  SELECT part_id, coalesce(model, '<none>') AS kind, model, coalesce(next_on, DATE '2025-12-31') - fitted_on AS days, next_on IS NOT NULL AS replaced FROM lives
), steps AS (
  SELECT a.part_id, a.kind, a.days, 1 - count(*) FILTER (b.days = a.days AND b.replaced) / count(*)::double AS kept
  FROM (SELECT DISTINCT part_id, kind, days FROM used WHERE replaced) a JOIN used b ON b.part_id = a.part_id AND b.kind = a.kind AND b.days >= a.days
  GROUP BY ALL
), curve AS (
  SELECT a.part_id, a.kind, a.days, product(b.kept) AS share
  FROM steps a JOIN steps b ON b.part_id = a.part_id AND b.kind = a.kind AND b.days <= a.days GROUP BY ALL
)
SELECT part_id, model, count(*), count(*) FILTER (replaced),
  (SELECT min(days) FROM curve c WHERE c.part_id = u.part_id AND c.kind = u.kind AND share <= 0.5 + 1e-9)
FROM used u GROUP BY part_id, kind, model
