WITH pm AS (
  SELECT * FROM (SELECT e.equipment_id, e.accounting_code, e.is_deleted, e.model_year, e.make, e.model, e.description,
                        unnest(e.pm_parts) AS p FROM equipment e)
  WHERE p.uom IS NOT NULL
),
r AS (SELECT DISTINCT p.part_number, p.part_description AS description, p.quantity, accounting_code AS unit,
        concat_ws('', model_year || ' ', make || ' ', model || ' ', substr(description, 1, 80)) AS name
      FROM pm WHERE NOT is_deleted),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY part_number ORDER BY description ASC NULLS FIRST, quantity ASC NULLS FIRST,
        unit ASC NULLS FIRST, name ASC NULLS FIRST) AS INTEGER) AS rn FROM r)
SELECT part_number AS part_key, rn AS row_number, CASE WHEN rn = 1 THEN part_number END AS part_number,
       CASE WHEN rn = 1 THEN description END AS description, quantity, unit, name
FROM n ORDER BY part_key, row_number
