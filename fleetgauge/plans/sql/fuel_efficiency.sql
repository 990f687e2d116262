WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
ops AS (
  SELECT DISTINCT entity_id AS equipment_id,
         CASE WHEN rtrim(o.string_value) = '' THEN u.string_value ELSE o.string_value END AS operator
  FROM equipment_fields o
  LEFT JOIN (SELECT DISTINCT entity_id AS unit, string_value FROM equipment_fields
             WHERE NOT is_deleted AND upper(rtrim(field_name)) = 'UNASSIGNED DESCRIPTION') u
       ON u.unit = o.entity_id AND rtrim(o.string_value) = ''
  WHERE NOT o.is_deleted AND upper(rtrim(o.field_name)) = 'OPERATOR'
),
f AS (
  SELECT t.transfer_id, t.transfer_date, t.quantity, t.fluid_code, list_sum(list_transform(list_filter(t.layers, lambda l: l.source_container_id = t.destination_container_id OR l.destination_container_id = t.destination_container_id), lambda l: CASE WHEN l.destination_container_id = t.destination_container_id THEN l.unit_cost * l.quantity ELSE -(l.unit_cost * l.quantity) END)) AS cost,
         NULLIF(t.odometer_reading, 0) AS odo, NULLIF(t.meter_reading, 0) AS hr,
         e.equipment_id, e.accounting_code AS code, concat_ws('', e.model_year || ' ', e.make || ' ', e.model || ' ', substr(e.description, 1, 80)) AS name
  FROM t JOIN fuel_containers c ON c.container_id = t.destination_container_id
  JOIN equipment e ON e.equipment_uid = c.equipment_uid
  WHERE t.transfer_type IN (0, 1) AND upper(rtrim(t.fluid_code)) IN ('ON-ROAD', 'UNLEADED') AND c.is_burn_tank
    AND len(list_filter(t.layers, lambda l: l.source_container_id = t.destination_container_id OR l.destination_container_id = t.destination_container_id)) > 0 AND t.employee_id IS NOT NULL AND e.accounting_code IS NOT NULL
),
d AS (
  SELECT *, lag(odo) OVER wo AS po, row_number() OVER wo AS ro, lag(hr) OVER wh AS ph, row_number() OVER wh AS rh
  FROM f
  WINDOW wo AS (PARTITION BY code ORDER BY odo ASC NULLS FIRST, transfer_date, transfer_id),
         wh AS (PARTITION BY code ORDER BY hr ASC NULLS FIRST, transfer_date, transfer_id)
),
x AS (
  SELECT *, CASE WHEN odo IS NULL THEN NULL WHEN ro = 1 THEN 0 WHEN po IS NULL THEN NULL WHEN po = 0 THEN 0 ELSE odo - po END AS miles, CASE WHEN hr IS NULL THEN NULL WHEN rh = 1 THEN 0 WHEN ph IS NULL THEN NULL WHEN ph = 0 THEN 0 ELSE hr - ph END AS hours FROM d
),
k AS (
  SELECT a.accounting_code AS vehicle, x.name, o.operator, x.fluid_code AS fluid, x.*
  FROM x LEFT JOIN ops o ON o.equipment_id = x.equipment_id
  JOIN equipment a ON a.accounting_code = x.code AND NOT a.is_deleted AND a.accounting_code BETWEEN '0900' AND '9999'
  WHERE CAST(x.transfer_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
),
g AS (
  SELECT vehicle, name, operator, fluid, count(*) AS transactions,
         sum(CAST(trunc(miles) AS BIGINT)) AS m, sum(CAST(trunc(hours) AS BIGINT)) AS h,
         avg(CAST(cost AS DOUBLE) / NULLIF(CAST(quantity AS DOUBLE), 0)) AS avg_price,
         sum(quantity) AS total_gallons, sum(cost) AS total_cost
  FROM k GROUP BY vehicle, name, operator, fluid
)
SELECT vehicle, name, operator, fluid, CAST(transactions AS BIGINT) AS transactions,
  CASE WHEN coalesce(m, 0) = 0 AND coalesce(h, 0) = 0 THEN ''
       WHEN m IS NULL THEN CAST(h AS VARCHAR) || ' Hours @ '
            || coalesce(CAST(CAST(total_gallons / h AS DECIMAL(38,2)) AS VARCHAR), '') || ' GPH'
       ELSE CAST(m AS VARCHAR) || ' Miles @ '
            || coalesce(CAST(CAST(m / NULLIF(total_gallons, 0) AS DECIMAL(38,2)) AS VARCHAR), '') || ' MPG'
  END AS efficiency,
  avg_price, CAST(total_gallons AS DECIMAL(38,2)) AS total_gallons, CAST(total_cost AS DECIMAL(38,4)) AS total_cost
FROM g ORDER BY vehicle, name, operator, fluid
