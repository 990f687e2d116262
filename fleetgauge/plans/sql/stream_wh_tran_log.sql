SELECT *, CAST(end_tran_date AS DATE) AS ingest_date FROM wh_tran_log WHERE tran_log_id IS NOT NULL AND tran_type IS NOT NULL
