SELECT wh_id, tran_type, date_trunc('hour', end_tran_date) AS window_start, count(*) AS entries, CAST(sum(tran_qty) AS BIGINT) AS quantity
FROM wh_tran_log WHERE end_tran_date IS NOT NULL GROUP BY 1, 2, 3
