WITH g AS (SELECT * FROM labor_entries WHERE NOT coalesce(regular_hours < 0 OR overtime_hours < 0 OR double_time_hours < 0, false)
    AND coalesce(regular_hours, 0) + coalesce(overtime_hours, 0) + coalesce(double_time_hours, 0) <= 24)
SELECT min(entry_id) AS entry_id, time_card_id, mechanic_id, work_order_id, item_code_id, work_date, regular_hours, overtime_hours,
  double_time_hours, base_rate, voided
FROM g GROUP BY time_card_id, mechanic_id, mechanic_first_name, mechanic_last_name, work_order_id, item_code_id, item_code, work_date,
  regular_hours, overtime_hours, double_time_hours, base_rate, overtime_factor, double_time_factor, voided
