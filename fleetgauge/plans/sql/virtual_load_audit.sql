WITH wh AS (SELECT wh_id FROM wh_loads GROUP BY wh_id ORDER BY count(*) DESC, wh_id LIMIT 1),
l AS (SELECT * FROM wh_loads WHERE upper(rtrim(wh_id)) = (SELECT upper(rtrim(wh_id)) FROM wh) AND upper(load_id) LIKE '%DOOR%'),
u AS (SELECT l.*, h.hu_id, h.alt_hu_id FROM l LEFT JOIN (SELECT load_master_id, unnest(handling_units) AS h FROM l) x USING (load_master_id)),
g AS (SELECT tran_log_id, employee_id, hu_id AS _hu, end_tran_date AS date FROM wh_tran_log WHERE tran_type = '322')
SELECT u.load_master_id, g.tran_log_id, g.employee_id, u.load_id, u.hu_id, u.alt_hu_id, g.date, u.door_loc,
  u.shipment_status, u.shipment_status_date, u.wh_id, u.execution_status
FROM u LEFT JOIN g ON g._hu = u.hu_id
ORDER BY tran_log_id NULLS FIRST, employee_id DESC NULLS LAST, hu_id DESC NULLS LAST
