SELECT accounting_code, count(*) FILTER (WHERE NOT is_deleted) AS active_units,
  list_sort(list(equipment_id) FILTER (WHERE NOT is_deleted)) AS equipment_ids,
  count(*) FILTER (WHERE is_deleted) AS deleted_units
FROM equipment WHERE accounting_code IS NOT NULL GROUP BY accounting_code
HAVING count(*) FILTER (WHERE NOT is_deleted) >= 2
