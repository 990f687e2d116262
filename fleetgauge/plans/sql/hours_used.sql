WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
q AS (
  SELECT t.*, c.equipment_uid FROM t JOIN fuel_containers c ON c.container_id = t.destination_container_id
  WHERE t.transfer_type IN (0, 1) AND upper(rtrim(t.fluid_code)) IN ('ON-ROAD', 'UNLEADED') AND c.is_burn_tank
    AND len(list_filter(t.layers, lambda l: l.source_container_id = t.destination_container_id OR l.destination_container_id = t.destination_container_id)) > 0
),
r AS (SELECT DISTINCT equipment_uid, transfer_date, NULLIF(meter_reading, 0) AS reading FROM q),
u AS (
  SELECT r.*, e.accounting_code AS code, concat_ws('', e.model_year || ' ', e.make || ' ', e.model || ' ', substr(e.description, 1, 80)) AS name
  FROM r JOIN equipment e ON e.equipment_uid = r.equipment_uid
  WHERE e.accounting_code IS NOT NULL AND e.equipment_id IN (SELECT equipment_id FROM unit_log WHERE entry_kind = 'METER')
),
d AS (
  SELECT *, lag(reading) OVER w AS prev, row_number() OVER w AS rn FROM u
  WINDOW w AS (PARTITION BY code ORDER BY reading ASC NULLS FIRST, transfer_date, equipment_uid)
),
x AS (SELECT code, name, transfer_date, CASE WHEN reading IS NULL THEN NULL WHEN rn = 1 THEN 0 WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0 ELSE reading - prev END AS delta FROM d)
SELECT a.accounting_code AS vehicle, x.name, CAST(sum(CAST(trunc(x.delta) AS BIGINT)) AS BIGINT) AS hours_used
FROM x JOIN equipment a ON a.accounting_code = x.code AND NOT a.is_deleted
     AND a.accounting_code BETWEEN '0900' AND '9999'
WHERE CAST(x.transfer_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2
ORDER BY 1, 2
