WITH pm AS (
  SELECT * FROM (SELECT e.equipment_id, e.accounting_code, e.is_deleted, e.model_year, e.make, e.model, e.description,
                        unnest(e.pm_parts) AS p FROM equipment e)
  WHERE p.uom IS NOT NULL
)
SELECT equipment_id, accounting_code, is_deleted, p.pm_setup_id, p.part_id, p.part_number, p.part_description, p.uom, p.quantity FROM pm
