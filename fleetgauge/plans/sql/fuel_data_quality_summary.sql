WITH r AS (SELECT *, CAST(date_trunc('month', transfer_date) AS DATE) AS month FROM fuel_transfers),
a AS (SELECT month, count(*) AS rows, count(DISTINCT transfer_id) AS transfers FROM r GROUP BY 1),
d AS (SELECT DISTINCT * FROM r),
b AS (SELECT month, count(*) AS drows, count(*) FILTER (WHERE quantity = 0) AS zero_quantity, count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
        count(*) FILTER (WHERE meter_reading_status >= 2 OR odometer_reading_status >= 2) AS bad_status,
        count(*) FILTER (WHERE (meter_reading IS NULL OR meter_reading = 0) AND (odometer_reading IS NULL OR odometer_reading = 0)) AS no_reading,
        count(*) FILTER (WHERE modified_at > transfer_date + INTERVAL 72 HOUR) AS late FROM d GROUP BY 1),
c AS (SELECT month, count(*) AS corrected FROM (SELECT month, transfer_id FROM r GROUP BY 1, 2 HAVING count(DISTINCT modified_at) >= 2) GROUP BY 1)
SELECT a.month, a.rows, a.transfers, a.rows - b.drows AS resends, CAST(coalesce(c.corrected, 0) AS BIGINT) AS corrected,
  b.zero_quantity, b.negative_quantity, b.bad_status, b.no_reading, b.late
FROM a JOIN b USING (month) LEFT JOIN c USING (month)
