WITH g AS (
  SELECT wh_id, hu_id, count(*) AS events, min(end_tran_date) AS first_event, max(end_tran_date) AS last_event,
    min(end_tran_date) FILTER (WHERE tran_type = '322') AS first_load_scan,
    min(end_tran_date) FILTER (WHERE tran_type = '341') AS first_parcel_scan
  FROM wh_tran_log WHERE hu_id IS NOT NULL AND end_tran_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(trunc((epoch_us(first_parcel_scan) - epoch_us(first_load_scan)) / 60000000.0) AS BIGINT) AS minutes_load_to_parcel FROM g
