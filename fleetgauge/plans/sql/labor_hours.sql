SELECT work_order_id, item_code_id, coalesce(mechanic_first_name, '') || coalesce(mechanic_last_name, '') AS mechanic,
  work_date, CAST(sum(regular_hours) AS DECIMAL(38,2)) AS regular, CAST(sum(overtime_hours) AS DECIMAL(38,2)) AS overtime,
  CAST(sum(double_time_hours) AS DECIMAL(38,2)) AS double_time,
  CAST(coalesce(sum(regular_hours), 0) + coalesce(sum(overtime_hours), 0) + coalesce(sum(double_time_hours), 0) AS DECIMAL(38,2)) AS total_hours
FROM labor_entries WHERE NOT voided GROUP BY 1, 2, 3, 4
