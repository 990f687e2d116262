WITH pm AS (
  SELECT * FROM (SELECT e.equipment_id, e.accounting_code, e.is_deleted, e.model_year, e.make, e.model, e.description,
                        unnest(e.pm_parts) AS p FROM equipment e)
  WHERE p.uom IS NOT NULL
)
SELECT DISTINCT accounting_code AS unit, p.quantity, p.uom, p.part_number, p.part_description AS description FROM pm
ORDER BY unit
