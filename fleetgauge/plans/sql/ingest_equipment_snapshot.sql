SELECT equipment_id, DATE '2025-12-31' AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current, accounting_code, name,
  location_id, job_id, is_deleted FROM equipment
