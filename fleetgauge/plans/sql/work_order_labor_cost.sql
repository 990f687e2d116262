SELECT work_order_id, count(*) AS lines, CAST(sum(CAST(base_rate * (regular_hours + overtime_factor * overtime_hours + double_time_factor * double_time_hours) AS DECIMAL(38,6))) AS DECIMAL(38,6)) AS labor_cost
FROM labor_entries WHERE NOT voided GROUP BY work_order_id
