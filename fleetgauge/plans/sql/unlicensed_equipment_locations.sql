SELECT DISTINCT e.accounting_code AS vehicle, e.model_year AS year, e.make, e.model,
  substr(e.description, 1, 80) AS description, j.code AS job, j.description AS job_description, l.name AS location
FROM equipment e LEFT JOIN sites j ON j.site_id = e.job_id LEFT JOIN sites l ON l.site_id = e.location_id
WHERE NOT e.is_deleted AND e.is_rental = false AND (e.licenses IS NULL OR len(e.licenses) = 0)
ORDER BY vehicle
