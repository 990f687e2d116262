WITH pm AS (
  SELECT * FROM (SELECT e.equipment_id, e.accounting_code, e.is_deleted, e.model_year, e.make, e.model, e.description,
                        unnest(e.pm_parts) AS p FROM equipment e)
  WHERE p.uom IS NOT NULL
)
SELECT rtrim(p.part_number) AS part_number, p.uom, count(DISTINCT equipment_id) AS units,
  count(DISTINCT p.pm_setup_id) AS setups, CAST(sum(p.quantity) AS DECIMAL(38,2)) AS quantity
FROM pm WHERE NOT is_deleted GROUP BY 1, 2
