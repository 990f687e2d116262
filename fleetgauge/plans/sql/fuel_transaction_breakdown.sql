WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
b AS (
  SELECT t.*, c.equipment_uid, c.fluid_code AS tank_fluid
  FROM t JOIN fuel_containers c ON c.container_id = t.destination_container_id
  WHERE c.is_burn_tank
),
qual AS (
  SELECT * FROM b
  WHERE transfer_type IN (0, 1) AND upper(rtrim(fluid_code)) IN ('ON-ROAD', 'UNLEADED')
),
code AS (
  SELECT e.accounting_code FROM fuel_transfers r
  JOIN fuel_containers c ON c.container_id = r.destination_container_id AND c.is_burn_tank
  JOIN equipment e ON e.equipment_uid = c.equipment_uid
  WHERE NOT e.is_deleted AND e.accounting_code IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
units AS (
  SELECT e.equipment_id, e.equipment_uid, e.accounting_code,
         concat_ws('', e.model_year || ' ', e.make || ' ', e.model || ' ', substr(e.description, 1, 80)) AS name
  FROM equipment e WHERE NOT e.is_deleted AND e.accounting_code = (SELECT accounting_code FROM code)
),
f AS (
  SELECT u.equipment_id, u.equipment_uid, u.accounting_code, u.name, q.tank_fluid,
         NULLIF(q.odometer_reading, 0) AS odo, NULLIF(q.meter_reading, 0) AS hr, q.transfer_date, q.quantity,
         q.employee_id,
         list_sum(list_transform(list_filter(q.layers, lambda l: l.source_container_id = q.destination_container_id
                                                   OR l.destination_container_id = q.destination_container_id),
                                 lambda l: CASE WHEN l.destination_container_id = q.destination_container_id
                                                THEN l.unit_cost * l.quantity ELSE -(l.unit_cost * l.quantity) END)) AS cost,
         coalesce(q.fueler_first_name, '') || ' ' || coalesce(q.fueler_last_name, '') AS fueler
  FROM qual q JOIN units u USING (equipment_uid)
  WHERE len(list_filter(q.layers, lambda l: l.source_container_id = q.destination_container_id
                                  OR l.destination_container_id = q.destination_container_id)) > 0
),
g AS (
  SELECT equipment_id, equipment_uid, accounting_code, name, tank_fluid, odo, hr, transfer_date, quantity, employee_id,
         sum(cost) AS total_cost, max(fueler) AS fueler
  FROM f GROUP BY equipment_id, equipment_uid, accounting_code, name, tank_fluid, odo, hr, transfer_date, quantity, employee_id
),
d AS (
  SELECT *, lag(odo) OVER wo AS po, row_number() OVER wo AS ro, lag(hr) OVER wh AS ph, row_number() OVER wh AS rh
  FROM g
  WINDOW wo AS (PARTITION BY accounting_code ORDER BY odo ASC NULLS FIRST, transfer_date ASC NULLS FIRST, hr ASC NULLS FIRST,
                quantity ASC NULLS FIRST, employee_id ASC NULLS FIRST, equipment_uid ASC NULLS FIRST, tank_fluid ASC NULLS FIRST),
         wh AS (PARTITION BY accounting_code ORDER BY hr ASC NULLS FIRST, transfer_date ASC NULLS FIRST, odo ASC NULLS FIRST,
                quantity ASC NULLS FIRST, employee_id ASC NULLS FIRST, equipment_uid ASC NULLS FIRST, tank_fluid ASC NULLS FIRST)
),
x AS (
  SELECT *,
    CASE WHEN odo IS NULL THEN NULL WHEN ro = 1 THEN 0 WHEN po IS NULL THEN NULL WHEN po = 0 THEN 0 ELSE odo - po END AS odo_delta,
    CASE WHEN hr IS NULL THEN NULL WHEN rh = 1 THEN 0 WHEN ph IS NULL THEN NULL WHEN ph = 0 THEN 0 ELSE hr - ph END AS hr_delta
  FROM d
),
cnt AS (
  SELECT equipment_uid, upper(rtrim(tank_fluid)) AS fl, count(*) AS transaction_count FROM b
  WHERE upper(rtrim(fluid_code)) = upper(rtrim(tank_fluid)) AND equipment_uid IN (SELECT equipment_uid FROM units)
  GROUP BY 1, 2
),
ops AS (
  SELECT DISTINCT entity_id AS equipment_id,
         CASE WHEN rtrim(o.string_value) = '' THEN u.string_value ELSE o.string_value END AS operator
  FROM equipment_fields o
  LEFT JOIN (SELECT DISTINCT entity_id AS unit, string_value FROM equipment_fields
             WHERE NOT is_deleted AND upper(rtrim(field_name)) = 'UNASSIGNED DESCRIPTION') u
       ON u.unit = o.entity_id AND rtrim(o.string_value) = ''
  WHERE NOT o.is_deleted AND upper(rtrim(o.field_name)) = 'OPERATOR'
)
SELECT x.accounting_code AS vehicle, x.transfer_date AS date, x.name, o.operator, x.fueler, x.tank_fluid AS fluid,
  coalesce(CAST(CAST(x.odo AS DECIMAL(38,2)) AS VARCHAR), '') || coalesce(CAST(CAST(x.hr AS DECIMAL(38,2)) AS VARCHAR), '') AS readings,
  coalesce(CAST(CAST(x.po AS DECIMAL(38,2)) AS VARCHAR), '')
    || CASE WHEN x.rh = 1 THEN '0.00' ELSE coalesce(CAST(CAST(x.ph AS DECIMAL(38,2)) AS VARCHAR), '') END AS previous_reading,
  coalesce(CAST(CAST(x.odo_delta AS DECIMAL(38,2)) AS VARCHAR), '')
    || coalesce(CAST(CAST(x.hr_delta AS DECIMAL(38,2)) AS VARCHAR), '') AS elapsed,
  coalesce(c.transaction_count, 0) AS transaction_count, x.quantity AS gallons,
  CAST(x.total_cost / NULLIF(x.quantity, 0) AS DECIMAL(38,6)) AS unit_price, CAST(x.total_cost AS DECIMAL(38,4)) AS total_cost
FROM x LEFT JOIN cnt c ON c.equipment_uid = x.equipment_uid AND c.fl = upper(rtrim(x.tank_fluid))
LEFT JOIN ops o ON o.equipment_id = x.equipment_id
ORDER BY vehicle, date
