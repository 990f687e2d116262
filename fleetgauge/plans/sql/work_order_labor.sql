WITH sub AS (SELECT DISTINCT entity_id AS equipment_id FROM equipment_fields
         WHERE NOT is_deleted AND upper(rtrim(field_name)) = 'SUBCONTRACTOR' AND bool_value),
so AS (SELECT w.work_order_id, e.name AS entity_name, substr(w.description, 1, 80) AS work_done
       FROM work_orders w LEFT JOIN equipment e ON e.equipment_id = w.entity_id
       WHERE w.entity_type = 0 AND w.entity_id IN (SELECT equipment_id FROM sub)),
h AS (
  SELECT work_order_id, item_code_id, coalesce(mechanic_first_name, '') || coalesce(mechanic_last_name, '') AS mechanic,
    work_date, CAST(coalesce(sum(regular_hours), 0) + coalesce(sum(overtime_hours), 0) + coalesce(sum(double_time_hours), 0) AS DECIMAL(38,2)) AS labor_hours
  FROM labor_entries WHERE NOT voided
    AND work_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY 1, 2, 3, 4
),
r AS (SELECT DISTINCT so.entity_name, h.work_order_id, h.mechanic, h.work_date AS date_worked, so.work_done, h.labor_hours
      FROM h JOIN so USING (work_order_id)),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY entity_name ORDER BY work_order_id ASC NULLS FIRST, mechanic ASC NULLS FIRST,
        date_worked ASC NULLS FIRST, work_done ASC NULLS FIRST, labor_hours ASC NULLS FIRST) AS INTEGER) AS rn FROM r)
SELECT entity_name AS entity_key, rn AS row_number, CASE WHEN rn = 1 THEN entity_name END AS entity_name,
  work_order_id, mechanic, date_worked, work_done, labor_hours
FROM n ORDER BY entity_key NULLS FIRST, row_number
