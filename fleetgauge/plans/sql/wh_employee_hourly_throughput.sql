SELECT wh_id, employee_id, date_trunc('hour', end_tran_date) AS hour, count(*) AS entries,
  CAST(sum(tran_qty) AS BIGINT) AS quantity, count(DISTINCT tran_type) AS tran_types
FROM wh_tran_log WHERE end_tran_date IS NOT NULL GROUP BY 1, 2, 3
